"""Reading source tables with declared schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from escalade.sources import schemas


def table_path(source: str, name: str) -> str:
    """Path of table ``name`` inside a folder of Parquet exports."""
    return f"{source.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source: str, name: str, columns: list[str] | None = None,
               where: Column | str | None = None, schema: StructType | None = None) -> DataFrame:
    """Read one table, whole or with a column list and a predicate.

    ``source`` is a folder of Parquet files named ``<table>.parquet`` or a
    JDBC URL (``jdbc:...``), in which case the table is read over JDBC.  The
    schema of a known raw table is declared, not inferred, so a missing
    column reads as null instead of failing.  Column pruning and the
    predicate reach the scan.
    """
    schema = schema or schemas.RAW.get(name)
    if source.startswith("jdbc:"):
        df = spark.read.format("jdbc").option("url", source).option("dbtable", name).load()
    else:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(table_path(source, name))
    if columns is not None:
        df = df.select(*columns)
    if where is not None:
        df = df.where(where)
    return df


def read_raw(spark: SparkSession, source: str, *names: str) -> list[DataFrame]:
    """Read several raw tables with their declared schemas."""
    return [read_table(spark, source, n) for n in names]


def file_system(spark: SparkSession, path: str):
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path or a pattern like ``folder/*.parquet`` matches anything, in any store that Spark reads."""
    fs, where = file_system(spark, path)
    return len(fs.globStatus(where) or []) > 0


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder, in any store that Spark reads."""
    fs, where = file_system(spark, path)
    return fs.exists(where) and fs.getFileStatus(where).isDirectory()
