"""Loading the raw tables once per job and choosing where results go."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from escalade.session import run_folder
from escalade.sources.tables import read_table
from escalade.sources.warehouse import Warehouse


class Tables:
    """Lazily read raw tables of one source folder with their declared schemas."""

    def __init__(self, spark: SparkSession, source: str):
        self.spark = spark
        self.source = source

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        df = read_table(self.spark, self.source, name)
        setattr(self, name, df)
        return df


def warehouse_for(spark: SparkSession, warehouse: Warehouse | str | None) -> Warehouse:
    """The given warehouse, or a new one under the session's shared folder."""
    if isinstance(warehouse, Warehouse):
        return warehouse
    return Warehouse(spark, warehouse or run_folder(spark, "warehouse"))
