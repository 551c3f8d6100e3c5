"""Intermediate tables in the cluster's shared folder.

A stored table cuts the plan that made it: a lost executor costs a re-read,
not a recomputation, and rows that came from Python are computed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from escalade.session import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under ``spark.checkpoint.dir`` and return the written table."""
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
