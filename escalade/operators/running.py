"""Running sums over sorted tables of any size, and the measures that are built on them.

A sorted table is cut into ranges; every task sums its own range and the sums
of the ranges before it are added.  No task holds all values of a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from escalade.session import shared_dir


def running_sums(df: DataFrame, by: str, order: str, values: Sequence[str]) -> DataFrame:
    """Add ``<value>_before``: the sum of each value over rows of the same ``by`` with a smaller ``order``.

    ``order`` must not repeat within ``by``.  The cut table is stored, as a
    second run of the plan could cut it elsewhere.
    """
    shared_dir(df.sparkSession)
    ranged = df.repartitionByRange(by, order).withColumn("_range", F.spark_partition_id()).checkpoint()
    within = Window.partitionBy("_range", by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranged.groupBy("_range", by).agg(*[F.sum(v).alias(f"_{v}") for v in values])
    earlier = Window.partitionBy(by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each range, and one more where a range begins a new group.
    offsets = ranges.select(F.col("_range").alias("_r"), F.col(by).alias("_b"), *[F.coalesce(F.sum(f"_{v}").over(earlier), F.lit(0)).alias(f"_{v}") for v in values])
    out = ranged.select("*", *[F.coalesce(F.sum(v).over(within), F.lit(0)).alias(f"{v}_before") for v in values])
    out = out.join(F.broadcast(offsets), (F.col("_range") == F.col("_r")) & F.col(by).eqNullSafe(F.col("_b")))
    return out.select(*df.columns, *[(F.col(f"{v}_before") + F.col(f"_{v}")).alias(f"{v}_before") for v in values])


def greatest_distance(left: DataFrame, right: DataFrame, features: Sequence[str]) -> DataFrame:
    """``feature, left_mean, right_mean, drift``: how far the distribution of each feature differs.

    ``drift`` is the greatest difference, over all values v, of the shares of
    rows with a value up to v: 0 for equal distributions, 1 for disjoint ones.
    Null values count as 0.  Where a side has no rows, its mean and all drifts are null.
    """
    spark = left.sparkSession

    def values(df, mine, other):
        pairs = F.array(*[F.struct(F.lit(i).alias("number"), F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias("value")) for i, f in enumerate(features)])
        return df.select(F.inline(pairs)).groupBy("number", "value").agg(F.count("*").alias(mine)).withColumn(other, F.lit(0).cast("long"))

    counts = values(left, "n_left", "n_right").unionByName(values(right, "n_right", "n_left"))
    counts = counts.groupBy("number", "value").agg(F.sum("n_left").alias("n_left"), F.sum("n_right").alias("n_right"))
    counts = running_sums(counts, "number", "value", ["n_left", "n_right"])
    totals = counts.groupBy("number").agg(
        *[F.sum(n).alias(f"all_{n}") for n in ("n_left", "n_right")],
        *[(F.sum(F.col("value") * F.col(n)) / F.nullif(F.sum(n), F.lit(0))).alias(f"mean_{n}") for n in ("n_left", "n_right")])
    share = {n: (F.col(f"{n}_before") + F.col(n)) / F.nullif(F.col(f"all_{n}"), F.lit(0)) for n in ("n_left", "n_right")}
    drift = counts.join(F.broadcast(totals), "number").groupBy("number").agg(F.max(F.abs(share["n_left"] - share["n_right"])).alias("drift"))
    names = spark.createDataFrame(list(enumerate(features)), "number int, feature string")
    return names.join(totals, "number", "left").join(drift, "number", "left").select(
        "feature", F.col("mean_n_left").alias("left_mean"), F.col("mean_n_right").alias("right_mean"), "drift")


def best_thresholds(scored: DataFrame, min_precision: float = 0.7, min_recall: float = 0.6, label: str = "escalated_flag",
                    score: str = "risk_score", by: str = "model_name") -> DataFrame:
    """The score from which flagging rows catches most positives while ``min_precision`` of the flagged are positive.

    One row per ``by``: ``threshold, flagged_count, precision, recall,
    meets_goals``.  Candidates are all distinct scores; of equally good ones
    the highest wins.  Null and NaN scores are never flagged, but their rows
    count for recall.  Without a candidate that is precise enough all values are null.
    """
    usable = F.col(score).isNotNull() & ~F.isnan(score)
    positives = scored.groupBy(by).agg(F.count_if(F.col(label) == 1).alias("positives"))
    counts = scored.where(usable).groupBy(by, (-F.col(score)).alias("down")).agg(
        F.count("*").alias("n"), F.count_if(F.col(label) == 1).alias("hits"))
    counts = running_sums(counts, by, "down", ["n", "hits"]).join(F.broadcast(positives), by)
    flagged, hits = F.col("n") + F.col("n_before"), F.col("hits") + F.col("hits_before")
    found = counts.select(by, F.struct((hits / F.nullif(F.col("positives"), F.lit(0))).alias("recall"), (-F.col("down")).alias("threshold"),
                                       flagged.alias("flagged_count"), (hits / flagged).alias("precision")).alias("x"))
    best = found.where(F.col("x.precision") >= min_precision).groupBy(by).agg(F.max("x").alias("x"))
    return positives.join(best, by, "left").select(
        by, "x.threshold", "x.flagged_count", "x.precision", "x.recall", F.coalesce(F.col("x.recall") >= min_recall, F.lit(False)).alias("meets_goals"))
