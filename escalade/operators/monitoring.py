"""Worklists and headline figures over scored tickets."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from escalade.session import shared_dir

ALL = "all"
BAND_EDGES = (0.4, 0.7)


def _valid(score: Column) -> Column:
    return score.isNotNull() & ~F.isnan(score)


def at_risk_tickets(scored: DataFrame, threshold: float = 0.5, statuses: Iterable[str] | str = ALL,
                    priorities: Iterable[str] | str = ALL) -> DataFrame:
    """Scored tickets at or above ``threshold`` with status and priority in the chosen sets.

    ``all`` omits the condition, so null statuses and priorities stay; sets
    compare exactly.  NaN never qualifies.
    """
    s = F.col("risk_score")
    cond = _valid(s) & (s >= threshold)
    if statuses != ALL:
        cond = cond & F.col("status").isin(list(statuses))
    if priorities != ALL:
        cond = cond & F.col("priority").isin(list(priorities))
    return scored.where(cond)


def risk_band(score: Column, edges=BAND_EDGES) -> Column:
    """High at or above the upper edge, Medium at or above the lower, else Low; null stays null."""
    lo, hi = edges
    return (F.when(score.isNull() | F.isnan(score), F.lit(None).cast("string"))
            .when(score >= hi, "High").when(score >= lo, "Medium").otherwise("Low"))


def risk_kpis(scored: DataFrame, threshold: float = 0.5, high: float = 0.7, **filters) -> DataFrame:
    """Total tickets, at-risk count, share and mean score, and high-risk count, in one aggregate."""
    s = F.col("risk_score")
    cond = _valid(s) & (s >= threshold)
    if filters.get("statuses", ALL) != ALL:
        cond = cond & F.col("status").isin(list(filters["statuses"]))
    if filters.get("priorities", ALL) != ALL:
        cond = cond & F.col("priority").isin(list(filters["priorities"]))
    row = scored.agg(F.count("*").alias("total_tickets"), F.count_if(cond).alias("at_risk_count"),
                     F.sum(F.when(cond, s)).alias("sum_risk"), F.count_if(cond & (s >= high)).alias("high_risk_count"))
    return row.select(
        "total_tickets", "at_risk_count",
        F.when(F.col("total_tickets") > 0, F.col("at_risk_count") / F.col("total_tickets")).otherwise(0.0)
        .alias("at_risk_share"),
        F.when(F.col("at_risk_count") > 0, F.col("sum_risk") / F.col("at_risk_count")).otherwise(0.0)
        .alias("mean_risk_score"),
        "high_risk_count")


def risk_distribution(scored: DataFrame) -> DataFrame:
    """Counts and shares over right-closed bins (0, 0.4], (0.4, 0.7], (0.7, 1]; three rows always.

    These bins differ from ``risk_band`` at 0.4 and 0.7 on purpose; a score
    of 0, null or NaN is in no bin but counts in the denominator.
    """
    s = F.col("risk_score")
    ok = _valid(s)
    row = scored.agg(F.count("*").alias("n"),
                     F.count_if(ok & (s > 0) & (s <= 0.4)).alias("Low"),
                     F.count_if(ok & (s > 0.4) & (s <= 0.7)).alias("Medium"),
                     F.count_if(ok & (s > 0.7) & (s <= 1.0)).alias("High"))
    bins = F.array(*[F.struct(F.lit(b).alias("bin"), F.col(b).alias("row_count")) for b in ("Low", "Medium", "High")])
    return row.select("n", F.inline(bins)).select(
        "bin", F.col("row_count").cast("bigint"),
        F.when(F.col("n") > 0, F.col("row_count") / F.col("n")).otherwise(0.0).alias("share"))


def filter_values(scored: DataFrame, columns=("status", "priority")) -> DataFrame:
    """Distinct raw values of each filter column (null is one value)."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                      for c in columns])
    return scored.select(F.inline(pairs)).distinct()


def global_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Number rows 1, 2, ... in ``order`` across the whole frame without one-partition windows.

    Rows are range-partitioned on the order keys, numbered within their
    partition, and shifted by the row counts of the partitions before them
    (a table with one row per partition).  The order must be total.  The
    partitioned rows are stored once, as a second run of the plan could cut
    the ranges elsewhere.
    """
    shared_dir(df.sparkSession)
    ranged = df.repartitionByRange(*order).withColumn("_pid", F.spark_partition_id()).checkpoint()
    local = ranged.withColumn("_rn", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)))
    sizes = local.groupBy("_pid").agg(F.count("*").alias("_n"))
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return local.join(F.broadcast(offsets.select("_pid", "_off")), "_pid") \
        .withColumn(name, (F.col("_off") + F.col("_rn")).cast("int")).drop("_pid", "_rn", "_off")


def created_date(created_at: Column) -> Column:
    """``YYYY-MM-DD`` of a parsed creation time, null when unreadable."""
    return F.date_format(created_at, "yyyy-MM-dd")


def risk_worklist(at_risk: DataFrame, limit: int | None = None) -> DataFrame:
    """At-risk tickets ranked by score (descending, then ticket id), with band and creation date.

    ``at_risk`` carries ``created_at`` parsed.  A limit keeps the first
    positions, taking only the top rows (no full sort).
    """
    order = [F.col("risk_score").desc(), F.col("ticket_id").asc()]
    cols = ["ticket_id", "risk_score", risk_band(F.col("risk_score")).alias("band"), "status", "priority",
            created_date(F.col("created_at")).alias("created_date")]
    if limit is not None:
        top = at_risk.orderBy(*order).limit(limit)
        ranked = top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
    else:
        ranked = global_positions(at_risk, order)
    return ranked.select("position", *cols)
