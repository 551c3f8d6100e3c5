"""Carrying whole document rows through joins, whatever their further columns are called."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def keyed(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key, row``: the row as one struct, and what identifies it."""
    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"),
                       F.struct(*[quoted(c) for c in docs.columns]).alias("row"))


def unpacked(docs: DataFrame, **changed: Column) -> list[Column]:
    """The columns of ``docs`` out of ``row``, some of them changed."""
    return [changed.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns]


def same_row(a: DataFrame, b: DataFrame) -> Column:
    return a["doc_id"].eqNullSafe(b["doc_id"]) & (a["text_key"] == b["text_key"])
