"""The nightly chain: dated by its run time, explained in the training set's own values."""

import datetime as dt

from pyspark.sql import functions as F

from escalade.plans.frozen import ticket_facts
from escalade.plans.refresh import nightly_refresh, score_with_saved_model
from escalade.sources.tables import read_table
from escalade.sources.warehouse import Warehouse


def test_refresh_publishes_a_worklist_and_raw_explanations(spark, data_dir, tmp_path):
    when = dt.datetime(2025, 3, 1)
    wh = Warehouse(spark, str(tmp_path / "warehouse"))
    worklist = nightly_refresh(spark, f"{data_dir}/sf0.001", wh, when).collect()
    assert worklist and sorted(r.position for r in worklist) == list(range(1, len(worklist) + 1))

    rows = {r.ticket_id: r for r in wh.read("features_store").collect()}
    created = {r.ticket_id: r.created_at for r in ticket_facts(read_table(spark, f"{data_dir}/sf0.001", "tickets")).collect()}
    some = next(t for t, c in created.items() if c is not None and t in rows)
    assert abs(rows[some].ticket_age_hrs - (when - created[some]).total_seconds() / 3600) < 1e-6

    factors = spark.read.json(wh.path("explanations/best_model_factors_jsonl")).select("ticket_id", F.explode("top_features").alias("f")).collect()
    assert factors
    for ticket, f in factors:
        assert f["original_feature"] == ("region" if f["feature"].startswith("region=") else f["feature"])
        stored = rows[ticket].asDict().get(f["original_feature"])
        if stored is not None:
            shown = f["feature_value"]
            assert shown == stored if f["original_feature"] == "region" else abs(float(shown) - stored) < 1e-4

    # The reloaded model and encoding score the same tickets alike, without a fit.
    scores = {r.ticket_id: r.probability for r in score_with_saved_model(spark, f"{data_dir}/sf0.001", wh, when).collect()}
    assert set(scores) == set(created) and all(abs(scores[r.ticket_id] - r.risk_score) < 1e-9 for r in worklist)
