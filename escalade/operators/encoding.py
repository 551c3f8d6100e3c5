"""Model inputs: the ordered split, fixed and fitted encodings, and class weights.

Everything fitted comes from training rows only.  Medians, means, deviations
and class counts are a handful of numbers and are applied to every row as
literals; the categories, whose number grows with the data, stay a table that
rows are joined with.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from escalade.operators.features import derived_features
from escalade.operators.monitoring import global_positions
from escalade.operators.selection import BRACKET_ACCURACY, DEFAULT_ACCURACY, exact_medians, kth_smallest
from escalade.sources.warehouse import Warehouse

RAW_NUMERIC = ["ticket_age_hrs", "num_transfers", "num_msgs_first_2h", "avg_response_time_secs",
               "experience_years", "sentiment"]
DERIVED = ["age_transfers_interaction", "msgs_per_response_ratio"]
SCALED = RAW_NUMERIC + DERIVED
REGIONS = ["North", "South", "East", "West"]
# The twelve model inputs, in the order the frozen models and attributions use.
MODEL_FEATURES = RAW_NUMERIC + [f"region_{r}" for r in REGIONS] + DERIVED


def ordered_split(df: DataFrame, order: str = "ticket_id", test_size: float = 0.2,
                  accuracy: int = BRACKET_ACCURACY) -> DataFrame:
    """Label the first ``floor(n * (1 - test_size))`` rows in key order ``train``, the rest ``test``.

    The cut key is found as an exact order statistic, then every row is
    compared with it: no global window or single-partition sort.  Keys must
    be unique.
    """
    n = df.count()
    cut = int(math.floor(n * (1.0 - test_size)))
    if cut <= 0:
        label = F.lit("test")
    elif cut >= n:
        label = F.lit("train")
    else:
        boundary = kth_smallest(df, order, [cut - 1], n, accuracy)[cut - 1]
        label = F.when(F.col(order) <= F.lit(boundary), "train").otherwise("test")
    return df.withColumn("split", label)


def fixed_encoding(df: DataFrame, keys: tuple[str, ...] = ("ticket_id",)) -> DataFrame:
    """``keys`` and the twelve numeric model inputs without fitting: null numerics are 0, regions are exact indicators."""
    base = df.select(
        *keys,
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in RAW_NUMERIC],
        *[F.col("region").eqNullSafe(r).cast("double").alias(f"region_{r}") for r in REGIONS])
    return derived_features(base).select(*keys, *MODEL_FEATURES)


def with_derived(df: DataFrame) -> DataFrame:
    """The eight numeric features as doubles, derived ones null where an input is null."""
    return derived_features(df.select("ticket_id", *[F.col(c).cast("double").alias(c) for c in RAW_NUMERIC],
                                      *[c for c in df.columns if c not in RAW_NUMERIC and c != "ticket_id"]))


def scaling_stats(train: DataFrame, columns: Sequence[str] = SCALED, approximate: bool = False,
                  accuracy: int = DEFAULT_ACCURACY) -> list[tuple[str, float, float, float]]:
    """(feature, fill value, mean, deviation) from training rows.

    The fill value is the exact median, or with ``approximate`` a
    ``percentile_approx`` median (rank error about ``1 / accuracy`` of the
    count).  Mean and population deviation are taken after filling; a zero
    deviation becomes 1.
    """
    if approximate:
        row = train.agg(*[F.percentile_approx(c, 0.5, accuracy).alias(c) for c in columns]).first()
        fills = {c: row[c] for c in columns}
    else:
        fills = exact_medians(train, columns)
    filled = {c: F.coalesce(F.col(c), F.lit(fills[c])) if fills[c] is not None else F.col(c) for c in columns}
    row = train.agg(*[F.avg(filled[c]).alias(f"m_{c}") for c in columns],
                    *[F.stddev_pop(filled[c]).alias(f"s_{c}") for c in columns]).first()
    out = []
    for c in columns:
        sd = row[f"s_{c}"]
        out.append((c, fills[c], row[f"m_{c}"], 1.0 if sd is None or sd == 0 else sd))
    return out


def _scaled(stats: Sequence[tuple[str, float, float, float]]) -> list[Column]:
    """(value filled with the training median - training mean) / training deviation, per feature."""
    cols = []
    for c, fill, mean, sd in stats:
        v = F.coalesce(F.col(c), F.lit(fill)) if fill is not None else F.col(c)
        cols.append(((v - F.lit(mean)) / F.lit(sd)).alias(c))
    return cols


def impute_and_scale(df: DataFrame, stats: Sequence[tuple[str, float, float, float]]) -> DataFrame:
    """Each row's numeric features, filled and standardised with training statistics."""
    return df.select("ticket_id", *_scaled(stats))


def region_categories(train: DataFrame, column: str = "region") -> DataFrame:
    """``category, position``: distinct training values (null read as ``missing``), numbered from 0 by code point."""
    seen = train.select(F.coalesce(F.col(column), F.lit("missing")).alias("category")).distinct()
    return global_positions(seen, [F.col("category")]).select("category", (F.col("position") - 1).alias("position"))


def _with_position(df: DataFrame, categories: DataFrame, column: str = "region") -> DataFrame:
    """Add ``own``, the position of the row's category; null where training rows never had it."""
    named = categories.select(F.col("category").alias("_category"), F.col("position").alias("own"))
    return df.join(named, F.coalesce(F.col(column), F.lit("missing")) == F.col("_category"), "left").drop("_category")


def one_hot(df: DataFrame, categories: DataFrame, column: str = "region") -> DataFrame:
    """Long form: one row per input row and category with its 0/1 value; an unseen value gives all zeros."""
    n = categories.count()
    rows = _with_position(df, categories, column).where(F.lit(n > 0))
    rows = rows.select("ticket_id", "own", F.explode(F.sequence(F.lit(0), F.lit(max(n - 1, 0)))).alias("position"))
    return rows.join(categories, "position").select(
        "ticket_id", "category", F.col("own").eqNullSafe(F.col("position")).cast("int").alias("value"))


@dataclass(frozen=True)
class Encoding:
    """What turns tickets into model inputs: scaling statistics and region categories of the training rows."""

    stats: Sequence[tuple[str, float, float, float]]
    categories: DataFrame

    def names(self) -> list[str]:
        """Names of the vector positions, one for each coefficient of a linear model."""
        return [c for c, *_ in self.stats] + [f"region={r.category}" for r in self.categories.orderBy("position").collect()]

    def apply(self, df: DataFrame, *keep: str) -> DataFrame:
        """Columns ``keep`` and ``features``: scaled numerics, then region indicators, as one ``array<double>``.

        ``df`` has the columns of ``with_derived``.
        """
        n, zero = self.categories.count(), F.lit(0.0)
        one = F.concat(F.array_repeat(zero, F.col("own")), F.array(F.lit(1.0)), F.array_repeat(zero, F.lit(n - 1) - F.col("own")))
        regions = F.coalesce(one, F.array_repeat(zero, n))
        return _with_position(df, self.categories).select(*keep, F.concat(F.array(*_scaled(self.stats)), regions).alias("features"))

    def save(self, warehouse: Warehouse, name: str) -> None:
        """Store the encoding as two tables whose names begin with ``name``."""
        stats = warehouse.spark.createDataFrame(
            [(i, *s) for i, s in enumerate(self.stats)], "place int, feature string, fill double, mean double, deviation double")
        warehouse.replace(f"{name}_scaling", stats)
        warehouse.replace(f"{name}_regions", self.categories)

    @classmethod
    def load(cls, warehouse: Warehouse, name: str) -> Encoding:
        """Read back what ``save`` stored."""
        stats = warehouse.read(f"{name}_scaling").orderBy("place").collect()
        return cls([(r.feature, r.fill, r["mean"], r.deviation) for r in stats], warehouse.read(f"{name}_regions"))


def class_weights(train: DataFrame, label: str = "escalated_flag") -> DataFrame:
    """Balanced weight ``n / (2 * class count)`` per class present in the training rows."""
    counts = train.groupBy(F.col(label).cast("int").alias(label)).agg(F.count("*").alias("row_count"))
    from pyspark.sql.window import Window
    total = F.sum("row_count").over(Window.partitionBy())
    return counts.select(label, "row_count", (total / (2.0 * F.col("row_count"))).alias("weight"))
