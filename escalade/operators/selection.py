"""Exact order statistics without a global sort or a single-task aggregate.

The k-th smallest value of a column is found by bracketing it with
approximate quantiles, counting the rows below the bracket, and ordering
only the distinct values inside it with their counts.  The bracket holds at
most about ``4 n / accuracy`` distinct values, so the exact step stays small
however large the column is and however often a value repeats.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

DEFAULT_ACCURACY = 100_000
#: Of the brackets: results are exact with any, and coarser summaries are quicker to merge.
BRACKET_ACCURACY = 10_000


def order_statistics(df: DataFrame, ranks: Mapping[str, Sequence[int]], sizes: Mapping[str, int],
                     accuracy: int = BRACKET_ACCURACY) -> dict[str, dict[int, float]]:
    """Exact values at 0-based ``ranks`` among the ``sizes`` non-null values of each column.

    All columns share three passes over ``df``; they are of one type.
    """
    out: dict[str, dict[int, float]] = {c: {} for c in ranks}
    wanted = [(c, k) for c, ks in ranks.items() for k in sorted(set(ks)) if 0 <= k < sizes[c]]
    if not wanted:
        return out
    slack = 2.0 / accuracy
    around = {c: [q for w, k in wanted if w == c for q in (max(0.0, k / sizes[c] - slack), min(1.0, (k + 1) / sizes[c] + slack))] for c, _ in wanted}
    row = df.agg(*[F.percentile_approx(c, qs, accuracy).alias(c) for c, qs in around.items()]).first()
    found = {c: iter(row[c]) for c in around}
    bounds = {}
    for i, (c, k) in enumerate(wanted):
        lo, hi = next(found[c]), next(found[c])
        if lo == hi:
            out[c][k] = lo
        else:
            bounds[i] = (lo, hi)
    if not bounds:
        return out
    row = df.agg(*[F.count_if(F.col(wanted[i][0]) < lo).alias(f"below{i}") for i, (lo, _) in bounds.items()],
                 *[F.count_if(F.col(wanted[i][0]).between(lo, hi)).alias(f"inside{i}") for i, (lo, hi) in bounds.items()]).first()
    items = []
    for i, (lo, hi) in bounds.items():
        (c, k), below = wanted[i], row[f"below{i}"]
        within = F.col(c).between(lo, hi)
        if not (below <= k < below + row[f"inside{i}"]):
            # The approximation missed (it should not); fall back to the whole range.
            within, below = F.col(c).isNotNull(), 0
        items.append(F.when(within, F.struct(F.lit(i).alias("i"), F.lit(k - below).alias("k"), F.col(c).alias("v"))))
    counts = df.select(F.explode(F.filter(F.array(*items), lambda x: x.isNotNull())).alias("x")).groupBy("x.i", "x.k", "x.v").count()
    upto = F.sum("count").over(Window.partitionBy("i").orderBy("v"))
    for r in counts.withColumn("upto", upto).where(F.col("upto") > F.col("k")).groupBy("i").agg(F.min("v").alias("v")).collect():
        c, k = wanted[r.i]
        out[c][k] = r.v
    return out


def kth_smallest(df: DataFrame, column: str, ranks: Sequence[int], n: int,
                 accuracy: int = BRACKET_ACCURACY) -> dict[int, float]:
    """Exact values at 0-based ``ranks`` among the ``n`` non-null values of ``column``."""
    return order_statistics(df, {column: ranks}, {column: n}, accuracy)[column]


def exact_medians(df: DataFrame, columns: Sequence[str], accuracy: int = BRACKET_ACCURACY) -> dict[str, float | None]:
    """Exact median of each column's non-null values (mean of the two middle ones for an even count)."""
    sizes = df.agg(*[F.count(c).alias(c) for c in columns]).first().asDict()
    middle = {c: ((n - 1) // 2, n // 2) for c, n in sizes.items() if n}
    found = order_statistics(df, middle, sizes, accuracy)
    return {c: (float(found[c][middle[c][0]]) + float(found[c][middle[c][1]])) / 2.0 if c in middle else None for c in columns}


def exact_median(df: DataFrame, column: str, accuracy: int = BRACKET_ACCURACY) -> float | None:
    """Exact median of the non-null values of one column."""
    return exact_medians(df, [column], accuracy)[column]
