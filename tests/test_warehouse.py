"""Replacing tables: a write that stops leaves the last table, and readers keep what they began with."""

import pytest
from pyspark.sql import functions as F

from escalade.sources.warehouse import Warehouse


def test_a_stopped_write_leaves_the_old_table(spark, tmp_path):
    wh = Warehouse(spark, f"{tmp_path}/warehouse")
    assert not wh.exists("numbers")
    first = wh.replace("numbers", spark.range(5))
    assert wh.exists("numbers") and wh.read("numbers").count() == 5
    broken = spark.range(100, numPartitions=4).withColumn("id", F.when(F.col("id") < 90, F.col("id")).otherwise(F.raise_error(F.lit("stopped for the test")).cast("long")))
    with pytest.raises(Exception):
        wh.replace("numbers", broken)
    assert wh.read("numbers").count() == 5
    # A table may be made from itself, and earlier readers are not disturbed.
    wh.replace("numbers", wh.read("numbers").union(spark.range(2)))
    assert wh.read("numbers").count() == 7 and first.count() == 5
    wh.append("numbers", spark.range(3))
    assert wh.read("numbers").count() == 10
    assert wh.append("log", spark.range(1)).count() == 1 and wh.append("log", spark.range(1)).count() == 2
