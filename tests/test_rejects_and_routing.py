"""Rejected rows, even shares and explained requests, against plain versions on rows made up for the tests."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from escalade.operators import routing
from escalade.operators.attribution import explain_by_named_model
from escalade.operators.routing import share_evenly
from escalade.operators.scoring import FrozenModel, Node, predict_numpy
from escalade.plans import etl, frozen, requests
from escalade.plans.common import Tables
from escalade.sources.warehouse import Warehouse


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rejected_and_kept_rows_make_up_the_raw_tables(spark, data_dir, tmp_path, folder):
    source, wh = f"{data_dir}/{folder}", Warehouse(spark, f"{tmp_path}/warehouse")
    faults = etl.quarantine_rejected_rows(spark, source, wh).collect()
    assert faults and len({r[:3] for r in faults}) == len(faults)
    for name, key in etl.PRIMARY_KEYS.items():
        raw = getattr(Tables(spark, source), name)
        kept = Counter(r[0] for r in etl.CLEANERS[name](raw).select(key).collect())
        lost = Counter(r[0] for r in raw.select(key).collect()) - kept
        assert {r.key_value: r.row_count for r in faults if r.table_name == name} == lost
        stored = wh.read(f"{name}_rejected")
        assert stored.count() == sum(lost.values())
        assert stored.drop("rejected_for").exceptAll(raw).isEmpty()


def test_each_fault_is_listed_with_its_value_as_stored(spark, tmp_path):
    rows = {
        "agents": ("agent_id long, name string, department string, experience_years string", [(1, "a", "x", " -2 "), (2, "b", "x", "many"), (3, "c", "x", None)]),
        "customers": ("customer_id long, name string, email string, region string", [(1, "a", " No Mail", "x"), (2, "b", None, "x"), (3, "c", "c@d", "x")]),
        "tickets": ("ticket_id long, customer_id long, agent_id long, subject string, status string, priority string, created_at string",
                    [(1, 1, 1, "s", " LOST ", "low", "2024-13-45 99:00:00"), (2, 1, 1, "s", " Open ", "low", "2024-01-05 10:00:00")]),
        "ticket_events": ("event_id long, ticket_id long, event_type string, event_description string, event_time string",
                          [(7, 1, "Xfer", "d", "2024-01-05 10:00:00"), (8, 1, "nap", "d", "2024-01-05 10:00:00"), (8, 1, "nap", "d", "2024-01-05 10:00:00")]),
    }
    for name, (schema, data) in rows.items():
        spark.createDataFrame(data, schema).write.parquet(f"{tmp_path}/in/{name}.parquet")
    found = {tuple(r) for r in etl.quarantine_rejected_rows(spark, f"{tmp_path}/in", f"{tmp_path}/out").collect()}
    assert found == {
        ("agents", 1, "experience_years", " -2 ", 1), ("customers", 1, "email", " No Mail", 1), ("customers", 2, "email", None, 1),
        ("tickets", 1, "created_at", "2024-13-45 99:00:00", 1), ("tickets", 1, "status", " LOST ", 1), ("ticket_events", 8, "event_type", "nap", 2)}


@pytest.mark.parametrize("n_tickets, n_agents", [(0, 3), (2, 5), (100, 1), (137, 10), (60, 0)])
def test_shares_are_even_and_few_tickets_move(spark, monkeypatch, n_tickets, n_agents):
    monkeypatch.setattr(routing, "RUN", 7)
    rng = random.Random(n_tickets)
    owners = [rng.choice([1, 1, 1, 2, 3, 99, None]) for _ in range(n_tickets)]  # 99 is no agent
    tickets = spark.createDataFrame(list(enumerate(owners)), "ticket_id long, agent_id long")
    agents = spark.createDataFrame([(a,) for a in range(1, n_agents + 1)], "agent_id long")
    rows = share_evenly(tickets, agents).collect()
    assert sorted((r.ticket_id, r.from_agent_id) for r in rows) == list(enumerate(owners))
    if not n_agents:
        assert all(r.to_agent_id is None for r in rows)
        return
    loads = Counter(r.to_agent_id for r in rows)
    low, more = divmod(n_tickets, n_agents)
    assert sorted(loads[a] for a in range(1, n_agents + 1)) == [low] * (n_agents - more) + [low + 1] * more
    held = sorted((owners.count(a) for a in range(1, n_agents + 1)), reverse=True)
    most = sum(min(h, low + (i < more)) for i, h in enumerate(held))
    assert sum(r.from_agent_id == r.to_agent_id for r in rows) == most
    again = share_evenly(spark.createDataFrame([(r.ticket_id, r.to_agent_id) for r in rows], tickets.schema), agents)
    assert again.where("not from_agent_id <=> to_agent_id").isEmpty()


def test_named_models_explain_their_own_rows(spark):
    tree = {0: Node("a", 0.5, 1, 2, None, 4), 1: Node(None, None, None, None, 1.0, 1), 2: Node(None, None, None, None, -1.0, 3)}
    models = {"tree": FrozenModel("tree", "boosted", 0.0, {}, {0: tree}), "line": FrozenModel("line", "linear", 0.0, {"a": 1.0, "b": -2.0, "c": 2.0})}
    df = spark.createDataFrame([(1, "tree", 0.0, 5.0, 5.0), (2, "line", 3.0, 2.0, 2.0), (3, "line", 3.0, 2.0, 2.0)],
                               "request_id long, model_name string, a double, b double, c double")
    rows = explain_by_named_model(df, models, {"a": 0.0, "b": 1.0, "c": 1.0}, n=2, features=["a", "b", "c"]).collect()
    found = {(r.request_id, r["rank"]): (r.feature, r.feature_value, r.shap_value, r.contribution) for r in rows}
    line = {1: ("a", 3.0, 3.0, "increases"), 2: ("c", 2.0, 2.0, "increases")}  # b and c are equally strong: the later one
    assert found == {(1, 1): ("a", 0.0, 1.5, "increases"), (1, 2): ("c", 5.0, 0.0, "decreases"),
                     **{(i, k): v for i in (2, 3) for k, v in line.items()}}


def test_request_factors_lead_to_the_score(spark, data_dir):
    """All twelve factors of a request add up from the model's base value to its score."""
    source = f"{data_dir}/sf0.001"
    rows = requests.explain_requests(spark, source, factors=12)
    scored = requests.score_requests_batch(spark, source).where("error is null")
    sums = rows.where("model_name = 'xgboost'").groupBy("request_id").agg(F.sum("shap_value").alias("total"), F.count("*").alias("n"))
    models = frozen.FrozenContext(spark, source).models
    found = sums.join(scored, "request_id").collect()
    base = {round(float(np.log(r.risk_score / (1 - r.risk_score))) - r.total, 6) for r in found}
    assert found and {r.n for r in found} == {12} and len(base) == 1
    aligned = requests.align_request_features(spark, source).join(scored, "request_id").where("model_used = 'random_forest'").limit(20).toPandas()
    names = models["random_forest"].inputs()
    assert np.allclose(predict_numpy(models["random_forest"], aligned[names].to_numpy(float), names), aligned["risk_score"])
