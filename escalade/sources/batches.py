"""Tables that change batch by batch, each batch wholly or not at all.

A batch writes new folders only.  Its rows of the keyed table come last, and
Spark marks that folder when it is whole: from then on the batch counts, in
all its tables at once.  What a stopped run left behind is never read.  The
keyed table is cut into buckets by key; a batch writes the buckets that it
touches and the others stay where they are.

Older folders are kept, as running jobs may still read them.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from escalade.sources.tables import file_system


class BatchTables:
    """``rows``, a table with one row per ``key``, and further tables that only grow, under one root."""

    def __init__(self, spark: SparkSession, root: str, schema: str, key: str = "ticket_id", buckets: int = 32):
        self.spark, self.root, self.schema, self.key, self.buckets = spark, root.rstrip("/"), schema, key, buckets

    def _found(self, pattern: str) -> list[str]:
        fs, where = file_system(self.spark, f"{self.root}/{pattern}")
        return sorted(x.getPath().toString() for x in fs.globStatus(where) or [])

    def batches(self) -> dict[int, str]:
        """Folder name of each batch that counts."""
        names = [re.search(r"/rows/([^/]+)/_SUCCESS$", x)[1] for x in self._found("rows/*/_SUCCESS")]
        return {int(name.partition("-")[0]): name for name in reversed(names)}

    def bucket(self):
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def read(self, only: list[int] | None = None) -> DataFrame:
        """The current rows, of some buckets or of all."""
        latest: dict[int, str] = {}
        counted = set(self.batches().values())
        for path in self._found("rows/*/bucket=*"):
            *_, batch, bucket = path.split("/")
            if batch in counted:
                latest[int(bucket.partition("=")[2])] = path
        paths = [p for b, p in latest.items() if only is None or b in only]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def read_grown(self, name: str, schema: str) -> DataFrame:
        """All rows that batches added to the table ``name``."""
        paths = [p for p in (f"{self.root}/{name}/{b}" for b in sorted(self.batches().values()))]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def write(self, batch: int, changed: DataFrame, **grown: DataFrame) -> None:
        """Add ``grown`` to their tables and put ``changed`` in place of the rows with the same keys.

        ``changed`` is read more than once; store it first.
        """
        name = f"{batch:012d}-{uuid.uuid4().hex[:8]}"
        for table, df in grown.items():
            df.write.parquet(f"{self.root}/{table}/{name}")
        touched = [r.b for r in changed.select(self.bucket().alias("b")).distinct().collect()]  # no more than there are buckets
        kept = self.read(touched).join(changed.select(self.key), self.key, "left_anti")
        rows = kept.unionByName(changed).withColumn("bucket", self.bucket())
        rows.repartition(max(1, len(touched)), "bucket").sortWithinPartitions("bucket", self.key).write.partitionBy("bucket").parquet(f"{self.root}/rows/{name}")
