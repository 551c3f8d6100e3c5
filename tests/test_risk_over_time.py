"""Streamed risk against the batch result, features at past moments against a full build over cut events,
and measures from running sums against plain computations."""

import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F
from escalade.operators.running import best_thresholds, greatest_distance, running_sums
from escalade.operators.text import ticket_sentiment
from escalade.plans.monitoring import risk_bands
from escalade.plans.streams import ticket_risk
from escalade.sources.batches import BatchTables
from escalade.streaming.risk import stream_ticket_risk


class StoppingTables(BatchTables):
    """Stops once, when the second batch has written everything but its rows."""

    stops = 1

    def read(self, only=None):
        if only is not None and len(self.batches()) == 1 and self.stops:
            self.stops -= 1
            raise InterruptedError
        return super().read(only)


def same_scores(a, b):
    a, b = ({r.ticket_id: (round(r.risk_score, 9), r.band) for r in df.collect()} for df in (a, b))
    return a == b


@pytest.mark.parametrize("files,at_once", [(4, 1), (5, 3)])
def test_stream_ends_at_the_batch_result(spark, data_dir, tmp_path, files, at_once):
    source, seed = f"{data_dir}/sf0.001", files
    events = spark.read.parquet(f"{source}/ticket_events.parquet")
    shuffled = events.withColumn("part", F.pmod(F.xxhash64("event_id", F.lit(seed)), F.lit(files)))
    for part in range(files):
        rows = shuffled.where(F.col("part") == part).drop("part")
        # Some events of the first file come again in every file.
        rows.union(shuffled.where("part = 0 and event_id % 7 = 0").drop("part")).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in/ticket_events.parquet")
    risk = ticket_risk(spark, source, f"{tmp_path}/risk", buckets=4)
    risk.tables.__class__ = StoppingTables
    with pytest.raises(Exception):
        stream_ticket_risk(spark, f"{tmp_path}/in", risk, f"{tmp_path}/progress", at_once)
    assert len(risk.tables.batches()) == 1
    found = stream_ticket_risk(spark, f"{tmp_path}/in", risk, f"{tmp_path}/progress", at_once)
    assert same_scores(found, risk_bands(spark, source))
    alerts = [r.ticket_id for r in risk.alerts().collect()]
    assert len(alerts) == len(set(alerts)) and {r.ticket_id for r in found.where("risk_score >= 0.5").collect()} <= set(alerts)


def test_running_sums_over_many_ranges(spark):
    rng = random.Random(1)
    rows = [(g, x, rng.randrange(9)) for g in ("a", "b", None) for x in rng.sample(range(1000), 300)]
    found = running_sums(spark.createDataFrame(rows, "g string, x int, n long").repartition(7), "g", "x", ["n"]).collect()
    assert len(found) == len(rows)
    assert all(r.n_before == sum(n for g, x, n in rows if g == r.g and x < r.x) for r in found)


def test_distance_of_distributions(spark):
    rng = random.Random(2)
    left = [(float(rng.randrange(20)), 1.0) for _ in range(300)] + [(None, 1.0)]
    right = [(float(rng.randrange(5, 30)), 2.0) for _ in range(170)]
    one, two = (spark.createDataFrame(x, "a double, b double") for x in (left, right))

    def share(rows, v):
        return sum((x[0] or 0.0) <= v for x in rows) / len(rows)

    want = max(abs(share(left, v) - share(right, v)) for v in range(31))
    found = {r.feature: r for r in greatest_distance(one, two.union(two), ["a", "b"]).collect()}
    assert found["a"].drift == pytest.approx(want) and found["b"].drift == 1.0
    assert found["a"].left_mean == pytest.approx(sum(x[0] or 0 for x in left) / len(left))
    assert {r.drift for r in greatest_distance(one, one, ["a", "b"]).collect()} == {0.0}
    for r in greatest_distance(one, two.where("false"), ["a", "b"]).collect():
        assert r.drift is None and r.right_mean is None and r.left_mean is not None
