"""Data-quality jobs: key checks, null profiles, class balance, dataset reports, type narrowing."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from pyspark.sql.types import DoubleType, FloatType, LongType, NumericType, StringType, StructField, StructType

VIOLATION_SCHEMA = StructType([
    StructField("table_name", StringType()), StructField("column_name", StringType()),
    StructField("violation", StringType()), StructField("key_value", LongType()),
    StructField("row_count", LongType()),
])


def key_violations(tables: Mapping[str, DataFrame], primary: Mapping[str, str],
                   foreign: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Null or repeated primary keys and orphan foreign keys, one row per violating value.

    ``primary`` maps a table to its key column; ``foreign`` lists
    ``(table, column, referenced table)``.  Foreign keys are counted per value
    before the anti join, so a value held by many rows is one row in the join.
    Null foreign keys are not violations.
    """
    parts = []
    for name, key in primary.items():
        counts = tables[name].groupBy(key).agg(F.count("*").alias("row_count"))
        parts.append(counts.where(F.col(key).isNull() | (F.col("row_count") > 1)).select(
            F.lit(name).alias("table_name"), F.lit(key).alias("column_name"),
            F.when(F.col(key).isNull(), "null_key").otherwise("duplicate_key").alias("violation"),
            F.col(key).cast("bigint").alias("key_value"), F.col("row_count")))
    for name, column, ref in foreign:
        ref_key = primary[ref]
        counts = (tables[name].where(F.col(column).isNotNull())
                  .groupBy(column).agg(F.count("*").alias("row_count")))
        targets = tables[ref].select(F.col(ref_key).alias(column)).where(F.col(column).isNotNull())
        parts.append(counts.join(targets, column, "left_anti").select(
            F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), F.lit("orphan").alias("violation"),
            F.col(column).cast("bigint").alias("key_value"), F.col("row_count")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def missing_profile(df: DataFrame, table_name: str | None = None) -> DataFrame:
    """Null count and percentage for every column, in one pass over the table.

    Empty or blank text is not null; values are counted as stored.
    """
    aggs = [F.count("*").alias("__rows")] + [F.count_if(F.col(c).isNull()).alias(c) for c in df.columns]
    wide = df.agg(*aggs)
    stacked = wide.select(
        F.col("__rows").alias("row_count"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("null_count"))
                            for c in df.columns])).alias("p"))
    out = stacked.select(
        F.lit(table_name).cast("string").alias("table_name"), F.col("p.column_name").alias("column_name"),
        F.col("row_count"), F.col("p.null_count").alias("null_count"),
        F.when(F.col("row_count") > 0, F.lit(100.0) * F.col("p.null_count") / F.col("row_count")).otherwise(0.0)
        .alias("null_pct"))
    return out


def label_distribution(df: DataFrame, label: str = "escalated_flag", split: str | None = "split") -> DataFrame:
    """Share of each class and the positive rate, overall and per split.

    Always six rows: splits ``all``, ``train``, ``test`` by class 0 and 1,
    with zero counts for absent cells; ``single_class`` flags a split with
    rows of fewer than two classes.  Only the small per-class count table is
    windowed.
    """
    spark = df.sparkSession
    by = [F.col(split).alias("split")] if split else [F.lit("all").alias("split")]
    counts = df.groupBy(*by, F.col(label).cast("int").alias(label)).agg(F.count("*").alias("n"))
    if split:
        counts = counts.unionByName(
            counts.groupBy(label).agg(F.sum("n").alias("n")).select(F.lit("all").alias("split"), label, "n"))
    grid = spark.createDataFrame([(s, k) for s in ("all", "train", "test") for k in (0, 1)],
                                 f"split string, {label} int")
    g = grid.join(counts, ["split", label], "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("bigint"))
    w = Window.partitionBy("split")
    total = F.sum("n").over(w)
    pos = F.sum(F.when(F.col(label) == 1, F.col("n")).otherwise(0)).over(w)
    classes = F.sum(F.when(F.col("n") > 0, 1).otherwise(0)).over(w)
    return g.select(
        "split", label, F.col("n").alias("row_count"),
        F.when(total > 0, F.col("n") / total).otherwise(0.0).alias("share"),
        F.when(total > 0, pos / total).otherwise(0.0).alias("positive_rate"),
        (classes < 2).alias("single_class"))


def dataset_report(df: DataFrame, generated_at: dt.datetime, label: str = "escalated_flag") -> DataFrame:
    """One summary record: rows, feature count, class shares and null counts per column.

    ``total_features`` is the column count minus one, as the label is counted
    and the id is not.  ``missing_values`` is a compact JSON object in column
    order.
    """
    aggs = [F.count("*").alias("__n"), F.count_if(F.col(label) == 0).alias("__c0"),
            F.count_if(F.col(label) == 1).alias("__c1")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"__null_{i}") for i, c in enumerate(df.columns)]
    one = df.agg(*aggs)
    missing = F.to_json(F.struct(*[F.col(f"__null_{i}").alias(c) for i, c in enumerate(df.columns)]))
    n = F.col("__n")
    return one.select(
        F.lit(generated_at).cast("timestamp_ntz").alias("generated_at"),
        n.alias("total_rows"), F.lit(len(df.columns) - 1).alias("total_features"),
        F.when(n > 0, F.col("__c0") / n).otherwise(0.0).alias("share_0"),
        F.when(n > 0, F.col("__c1") / n).otherwise(0.0).alias("share_1"),
        missing.alias("missing_values"))


_INT_RANGES = [("tinyint", -(1 << 7), (1 << 7) - 1), ("smallint", -(1 << 15), (1 << 15) - 1),
               ("int", -(1 << 31), (1 << 31) - 1), ("bigint", -(1 << 63), (1 << 63) - 1)]


def narrow_types(df: DataFrame, exclude: Sequence[str] = ("ticket_id",)) -> DataFrame:
    """The narrowest type for each numeric column, from one aggregate over the table.

    Integers take the first of tinyint, smallint, int, bigint holding their
    range; doubles become float when every value survives a 32-bit round
    trip.  An all-null column keeps its type.
    """
    cols = [f for f in df.schema.fields
            if isinstance(f.dataType, NumericType) and f.name not in exclude]
    aggs = []
    for i, f in enumerate(cols):
        c = F.col(f.name)
        aggs += [F.min(c).cast("double").alias(f"mn{i}"), F.max(c).cast("double").alias(f"mx{i}")]
        if isinstance(f.dataType, (DoubleType, FloatType)):
            aggs.append(F.count_if(c.cast("float").cast("double") != c).alias(f"lossy{i}"))
    one = df.agg(*aggs)
    rows = []
    for i, f in enumerate(cols):
        src = f.dataType.simpleString()
        mn, mx = F.col(f"mn{i}"), F.col(f"mx{i}")
        if isinstance(f.dataType, (DoubleType, FloatType)):
            narrow = F.when(mn.isNull(), F.lit(src)).when(F.col(f"lossy{i}") == 0, "float").otherwise("double")
        else:
            narrow = F.lit(src)
            for name, lo, hi in reversed(_INT_RANGES):
                narrow = F.when((mn >= lo) & (mx <= hi), F.lit(name)).otherwise(narrow)
            narrow = F.when(mn.isNull(), F.lit(src)).otherwise(narrow)
        rows.append(F.struct(F.lit(f.name).alias("column_name"), F.lit(src).alias("source_type"),
                             narrow.alias("narrow_type"), mn.alias("min_value"), mx.alias("max_value")))
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def apply_narrow_types(df: DataFrame, types: DataFrame) -> DataFrame:
    """Cast columns to the types chosen by ``narrow_types`` (a tiny table, read on the driver)."""
    chosen = {r["column_name"]: r["narrow_type"] for r in types.collect()}
    return df.select(*[F.col(c).cast(chosen[c]).alias(c) if c in chosen else F.col(c) for c in df.columns])
