"""Core features on a hand-built case and against reference SQL on the odd tables."""

import datetime as dt

from conftest import duck, same_rows

from escalade.operators.features import features_core, valid_events
from escalade.plans.features import CORE_FEATURES_SQL, core_features


def test_small_case(spark):
    t = "2024-01-01 10:00:00"
    tickets = spark.createDataFrame([(i, 1 if i < 5 else None, 1 if i < 5 else None, "s", "Open", "Low", t)
                                     for i in range(1, 6)], "ticket_id long, customer_id long, agent_id long, "
                                    "subject string, status string, priority string, created_at string")
    ev = [(1, 1, "Commented", "2024-01-01 10:30:00"), (2, 1, "Commented", "2024-01-01 12:00:00"),
          (3, 1, "Commented", "2024-01-01 13:30:00"), (4, 1, "Updated", "2024-01-01 11:00:00"),
          (5, 1, "Updated", "2024-01-01 11:05:00"), (6, 2, "Commented", "2024-01-01 12:00:01"),
          (7, 3, "Commented", "2024-01-01 09:00:00"), (8, 4, "Commented", "2024-01-01 11:00:00"),
          (9, 4, "Commented", "2024-01-01 11:00:00"), (9, 4, "Commented", "2024-01-01 11:00:00")]
    events = spark.createDataFrame([(a, b, c, "x", d) for a, b, c, d in ev],
                                   "event_id long, ticket_id long, event_type string, event_description string, "
                                   "event_time string")
    customers = spark.createDataFrame([(1, "n", "e@x", "North")], "customer_id long, name string, email string, "
                                      "region string")
    agents = spark.createDataFrame([(1, "a", "Sales", " 7.9 ")], "agent_id long, name string, department string, "
                                   "experience_years string")
    rows = {r.ticket_id: r for r in features_core(tickets, events, customers, agents,
                                                  as_of=dt.datetime(2024, 1, 2, 10, 30)).collect()}
    assert rows[1].ticket_age_hrs == 24.5
    assert (rows[1].num_transfers, rows[1].num_msgs_first_2h, rows[1].avg_response_time_secs) == (2, 2, 5400.0)
    assert (rows[2].num_msgs_first_2h, rows[2].avg_response_time_secs) == (0, -1.0)
    assert (rows[3].num_msgs_first_2h, rows[3].avg_response_time_secs) == (1, -1.0)
    assert (rows[4].num_msgs_first_2h, rows[4].avg_response_time_secs) == (2, 0.0)
    assert (rows[5].region, rows[5].experience_years, rows[5].num_transfers) == ("unknown", 0, 0)
    assert rows[1].experience_years == 7


def test_matches_reference_sql_on_odd_tables(spark, data_dir):
    src = f"{data_dir}/odd"
    assert same_rows(core_features(spark, src).collect(), duck(src, CORE_FEATURES_SQL))


def test_copies_of_events_are_told_apart_without_sorting(spark):
    rows = [(1, 1, "Commented", "2024-01-01 10:30:00"), (1, 1, "Commented", "2024-01-01 10:30:00"), (2, 1, None, " 2024-01-01T11:00:00 "), (3, 1, "Updated", "soon")]
    found = valid_events(spark.createDataFrame(rows, "event_id long, ticket_id long, event_type string, event_time string"))
    assert sorted((r.event_id, r.kind, r.t.hour) for r in found.collect()) == [(1, 2, 10), (2, 0, 11)]
    assert "SortAggregate" not in found._jdf.queryExecution().executedPlan().toString()
