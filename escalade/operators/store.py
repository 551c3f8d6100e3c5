"""The training set: core features, sentiment and label per ticket, checked and loaded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, StringType

from escalade.sources.schemas import TRAINING_SET
from escalade.sources.tables import exists
from escalade.sources.warehouse import CSV

STORE_COLUMNS = [f.name for f in TRAINING_SET.fields]


def assert_unique(df: DataFrame, key: str, what: str) -> None:
    """Fail when ``df`` is empty or repeats ``key``."""
    row = df.agg(F.count("*").alias("n"), F.count_distinct(key).alias("d"),
                 F.count_if(F.col(key).isNull()).alias("nulls")).first()
    if row["n"] == 0:
        raise ValueError(f"{what} is empty")
    if row["d"] + (1 if row["nulls"] else 0) != row["n"] or row["nulls"] > 1:
        raise ValueError(f"{what} repeats {key}")


def feature_store(core: DataFrame, sentiment: DataFrame, labels: DataFrame, check: bool = True) -> DataFrame:
    """Inner join of core features, sentiment and label on ``ticket_id``.

    Tickets without a document have no sentiment and drop out.  With
    ``check`` an empty side or a repeated key on either join side fails the
    job; the inputs should be materialised (checkpointed) first, as the
    checks read them.
    """
    if check:
        assert_unique(core, "ticket_id", "core features")
        assert_unique(sentiment, "ticket_id", "text features")
        assert_unique(labels, "ticket_id", "labels")
    return (core.join(sentiment.select("ticket_id", "sentiment"), "ticket_id")
            .join(labels.select("ticket_id", "escalated_flag"), "ticket_id")
            .select(*STORE_COLUMNS))


def export_dataset(df: DataFrame, path: str, fmt: str = "csv") -> None:
    """Write a CSV with a header or Snappy Parquet."""
    if fmt == "csv":
        df.write.mode("overwrite").options(**CSV).csv(path)
    elif fmt == "parquet":
        df.write.mode("overwrite").option("compression", "snappy").parquet(path)
    else:
        raise ValueError(f"unknown format {fmt}")


def _csv_header(spark: SparkSession, path: str) -> list[str] | None:
    """Column names of a CSV export, or None when it is missing or has no header."""
    if not exists(spark, path):
        return None
    try:
        return spark.read.options(**CSV).csv(path).columns
    except Exception:
        return None


def read_training_csv(spark: SparkSession, path: str) -> DataFrame | None:
    """A usable CSV export read with the declared column types, or None.

    Usable means it exists, has at least one row and has ``ticket_id`` and
    ``escalated_flag`` columns.  Columns are matched by header name.
    """
    header = _csv_header(spark, path)
    if not header or "ticket_id" not in header or "escalated_flag" not in header:
        return None
    declared = {f.name: f.dataType for f in TRAINING_SET.fields}
    schema = StructType([StructField(c, declared.get(c, StringType()), True) for c in header])
    df = spark.read.schema(schema).options(**CSV, multiLine=True, mode="PERMISSIVE").csv(path)
    if df.isEmpty():
        return None
    return df.select(*[F.col(c) if c in header else F.lit(None).cast(t).alias(c) for c, t in declared.items()])


def load_training_data(spark: SparkSession, csv_paths: Sequence[str], store: DataFrame | None,
                       rebuild) -> DataFrame:
    """The training set from the first usable source.

    CSV exports are tried in order, then the stored table (``store``); a
    missing or empty store is rebuilt by ``rebuild()``.
    """
    for p in csv_paths:
        df = read_training_csv(spark, p)
        if df is not None:
            return df
    if store is not None and not store.isEmpty():
        return store.select(*STORE_COLUMNS)
    return rebuild().select(*STORE_COLUMNS)
