"""Results that must not depend on partitioning, storage or repeated values."""

import datetime as dt

from pyspark.sql import functions as F

from escalade.operators.encoding import Encoding, one_hot, region_categories
from escalade.operators.monitoring import risk_worklist
from escalade.operators.selection import exact_median
from escalade.operators.store import export_dataset, read_training_csv
from escalade.session import run_folder
from escalade.sources.schemas import TICKET_EVENTS, TRAINING_SET
from escalade.sources.warehouse import Warehouse
from escalade.streaming.events import stream_clean_ticket_events


def test_worklist_positions_have_no_gaps_over_many_partitions(spark):
    n = 400_000
    scored = spark.range(n).select(F.col("id").alias("ticket_id"), (F.pmod(F.xxhash64("id"), F.lit(1000)) / 1000).alias("risk_score"),
                                   F.lit("open").alias("status"), F.lit("High").alias("priority"), F.lit(dt.datetime(2024, 1, 1)).alias("created_at"))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    out = risk_worklist(scored)
    row = out.agg(F.count("*"), F.count_distinct("position"), F.min("position"), F.max("position"), F.count_distinct("ticket_id")).first()
    assert tuple(row) == (n, n, 1, n, n)
    spark.conf.set("spark.sql.shuffle.partitions", "4")


def test_median_of_a_column_of_mostly_equal_values(spark):
    df = spark.range(1000).select(F.when(F.col("id") < 700, -1.0).otherwise(F.col("id").cast("double")).alias("v"))
    assert exact_median(df, "v") == -1.0
    assert exact_median(df.where("v > 0"), "v") == 849.5


def test_csv_keeps_spaces_null_and_empty_text(spark):
    rows = [(1, 1.5, 2, 3, -1.0, " East ", 4, 0.5, 1), (2, None, 0, 0, 2.0, "", 0, None, 0), (3, 0.0, 0, 0, 2.0, None, None, 0.1, 0),
            (4, 0.0, 0, 0, 2.0, 'a "b", c\nd', 1, 0.1, 0)]
    df = spark.createDataFrame(rows, TRAINING_SET)
    path = run_folder(spark, "csv")
    export_dataset(df, path)
    assert sorted(map(tuple, read_training_csv(spark, path).collect())) == rows


def test_warehouse_sees_tables_under_a_uri(spark):
    root = run_folder(spark, "warehouse")
    wh = Warehouse(spark, root if ":" in root else f"file://{root}")
    assert not wh.exists("numbers")
    wh.replace("numbers", spark.range(3))
    assert wh.exists("numbers")


def test_stream_reads_a_table_that_is_a_folder_of_parts(spark):
    rows = [(i, 1, "XFER", "moved", f"2024-01-01 10:{i:02d}:00") for i in range(30)]
    source = run_folder(spark, "exports")
    events = spark.createDataFrame(rows + rows[:3], TICKET_EVENTS)
    events.repartition(3).write.parquet(f"{source}/ticket_events.parquet")
    out = stream_clean_ticket_events(spark, source, run_folder(spark, "out"), run_folder(spark, "progress"))
    assert sorted(r.event_id for r in out.collect()) == list(range(30))


def test_regions_are_encoded_whatever_their_number(spark):
    train = spark.range(12_000).select(F.format_string("r%05d", "id").alias("region"))
    new = spark.createDataFrame([(1, "r00002", 5.0), (2, None, None), (3, "r11999", 1.0)], "ticket_id long, region string, age double")
    fitted = Encoding([("age", 3.0, 1.0, 2.0)], region_categories(train))
    found = {r.ticket_id: r.features for r in fitted.apply(new, "ticket_id").collect()}
    assert {i: (len(f), f[0], [k for k, x in enumerate(f[1:]) if x]) for i, f in found.items()} == {
        1: (12_001, 2.0, [2]), 2: (12_001, 1.0, []), 3: (12_001, 0.0, [11_999])}
    assert fitted.names()[:2] == ["age", "region=r00000"]

    few = region_categories(spark.createDataFrame([("b",), (None,), ("b",)], "region string"))
    assert sorted(map(tuple, one_hot(new.replace("r00002", "b"), few).collect())) == [
        (1, "b", 1), (1, "missing", 0), (2, "b", 0), (2, "missing", 1), (3, "b", 0), (3, "missing", 0)]
