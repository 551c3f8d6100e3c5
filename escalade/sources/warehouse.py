"""Named tables stored as Parquet folders under one root.

The jobs publish their results here ("replace table features_core", "append
to etl_logs").  A root on shared storage survives executor loss; the jobs
take the root as a parameter.  A JDBC URL as root writes the tables to a
database instead.

Replacing a table writes a new version beside the old one.  Spark marks a
version when it is whole, and readers take the newest marked one: a write that
stops halfway leaves the last table in place.  Old versions are kept for jobs
that still read them; remove them when none does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from escalade.sources.tables import exists, file_system

#: Options under which text comes back from CSV as it was written: spaces kept, null told from empty text.
CSV = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "nullValue": "\\N", "escape": '"'}


class Warehouse:
    """A folder of named Parquet tables (or a JDBC database)."""

    def __init__(self, spark: SparkSession, root: str, jdbc_batch_size: int = 1000):
        self.spark = spark
        self.root = root.rstrip("/")
        self.jdbc_batch_size = jdbc_batch_size

    @property
    def is_jdbc(self) -> bool:
        return self.root.startswith("jdbc:")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def versions(self, name: str, whole: str = "/_SUCCESS") -> list[str]:
        """Folders of the whole versions of a table, oldest first; with ``whole=""`` also of others."""
        fs, where = file_system(self.spark, f"{self.path(name)}/v????????{whole}")
        found = (x.getPath().toString() for x in fs.globStatus(where) or [])
        return sorted(x.removesuffix(whole) for x in found)

    def exists(self, name: str) -> bool:
        if self.is_jdbc:
            try:
                self.read(name).schema
                return True
            except Exception:
                return False
        return bool(self.versions(name)) or any(exists(self.spark, f"{self.path(name)}/{files}") for files in ("*.parquet", "*=*/*.parquet"))

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        if self.is_jdbc:
            return self.spark.read.format("jdbc").option("url", self.root).option("dbtable", name).load()
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        # A table that a stream appends to has no versions.
        return reader.parquet((self.versions(name) or [self.path(name)])[-1])

    def _write(self, df: DataFrame, name: str, mode: str, sort_by: str | None = None) -> None:
        if self.is_jdbc:
            (df.write.format("jdbc").option("url", self.root).option("dbtable", name)
             .option("batchsize", self.jdbc_batch_size).mode(mode).save())
            return
        if sort_by is not None:
            # Sorted files let Parquet statistics skip row groups on key lookups.
            df = df.sortWithinPartitions(sort_by)
        versions = self.versions(name)
        if mode == "append" and versions:
            path = versions[-1]
        else:
            number = max([int(x[-8:]) for x in self.versions(name, "")], default=0) + 1
            path = f"{self.path(name)}/v{number:08d}"
        df.write.mode("append").option("compression", "snappy").parquet(path)

    def replace(self, name: str, df: DataFrame, sort_by: str | None = None) -> DataFrame:
        """Replace table ``name`` with ``df`` and return the stored table."""
        self._write(df, name, "overwrite", sort_by)
        return self.read(name)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows, creating the table on first use."""
        self._write(df, name, "append")
        return self.read(name)
