"""JSON exports, on rows made up for the tests."""

import datetime as dt
import json

import pytest

from escalade.sources.sinks import read_wrapped_json, write_wrapped_json


@pytest.mark.parametrize("n", [0, 1, 500])
def test_wrapped_json_is_one_document_with_a_line_for_each_row(spark, tmp_path, n):
    rows = [(i, [(f'a "{i}",\n]}}', None), (None, 0.5)] if i % 3 else None, i / 7) for i in range(n)]
    df = spark.createDataFrame(rows, "ticket_id long, top_features array<struct<feature:string,shap_value:double>>, strength double").repartition(5)
    path = str(tmp_path / "tickets.json")
    for _ in range(2):
        write_wrapped_json(df, path, dt.datetime(2025, 1, 1))
    text = open(path).read()
    found = json.loads(text)
    assert (found["generated_at"], found["total_tickets"]) == ("2025-01-01T00:00:00", n)
    assert [r["ticket_id"] for r in found["ticket_features"]] == list(range(n)) and len(text.splitlines()) == n + 2
    assert sorted(read_wrapped_json(spark, path, df.schema).collect()) == sorted(df.collect())
