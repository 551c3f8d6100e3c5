"""JSON exports of per-ticket explanations, in line and wrapped forms."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from escalade.session import run_folder
from escalade.sources.tables import file_system


def write_json_lines(df: DataFrame, path: str) -> None:
    """One JSON object per row and line; nulls are written so they read back as nulls."""
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)


def write_wrapped_json(df: DataFrame, path: str, generated_at: dt.datetime) -> None:
    """One JSON file ``{generated_at, total_tickets, ticket_features: [...]}``, each row on a line of its own.

    The rows are sorted and written as lines by all tasks; their bytes are then
    copied into the file one after another, so no memory holds the whole list.
    """
    spark = df.sparkSession
    lines = run_folder(spark, "explanations")
    row = F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})
    df.orderBy(*df.columns).select(F.concat(F.lit(","), row).alias("value")).write.option("compression", "none").text(lines)
    head = {"generated_at": generated_at.isoformat(), "total_tickets": spark.read.text(lines).count()}
    source, parts = file_system(spark, f"{lines}/part-*")
    target, where = file_system(spark, path)
    out = target.create(where, True)
    try:
        out.write(bytearray((json.dumps(head)[:-1] + ', "ticket_features": [\n').encode()))
        first = True
        for part in sorted(source.globStatus(parts) or [], key=lambda x: x.getPath().getName()):
            if part.getLen():
                rows = source.open(part.getPath())
                try:
                    if first:  # the first row follows no other: a space takes the place of its comma
                        rows.read()
                        out.write(bytearray(b" "))
                        first = False
                    spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes(rows, out, 1 << 20, False)
                finally:
                    rows.close()
        out.write(bytearray(b"]}\n"))
    finally:
        out.close()


def read_wrapped_json(spark: SparkSession, path: str, row_schema: StructType) -> DataFrame:
    """Rows of a file that ``write_wrapped_json`` wrote, read line by line with a declared schema."""
    rows = spark.read.text(path).where(F.substring("value", 1, 1).isin(" ", ","))
    return rows.select(F.from_json(F.expr("substring(value, 2)"), row_schema, {"mode": "FAILFAST"}).alias("row")).select("row.*")


def read_json_lines(spark: SparkSession, path: str, row_schema: StructType) -> DataFrame:
    return spark.read.schema(row_schema).json(path)
