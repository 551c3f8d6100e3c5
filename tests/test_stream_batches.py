"""Streams over folders of many small files."""

from pathlib import Path

from escalade.streaming.events import stream_clean_ticket_events


def test_small_files_share_a_batch(spark, tmp_path):
    schema = "event_id long, ticket_id long, event_type string, event_description string, event_time string"
    for i in range(5):
        rows = [(i, 1, "message", "Still waiting.", "2024-01-01 10:00:00"), (99, 1, "message", "Hello again.", "2024-01-01 11:00:00")]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in/ticket_events.parquet")
    found = stream_clean_ticket_events(spark, f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/progress")
    assert sorted(r.event_id for r in found.collect()) == [0, 1, 2, 3, 4, 99]
    assert len([p for p in Path(f"{tmp_path}/progress/commits").iterdir() if p.name.isdigit()]) == 1
