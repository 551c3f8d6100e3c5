"""Raw rows that cleaning drops, and the column at fault in each."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from escalade.functions.text import strip_text
from escalade.functions.times import parse_text_time
from escalade.operators.cleaning import DEFAULT_EVENT_ALIASES, DEFAULT_EVENT_TYPES, DEFAULT_STATUSES, map_values, read_decimal


def usable_values(statuses: Iterable[str] = DEFAULT_STATUSES, aliases: Mapping[str, str] = DEFAULT_EVENT_ALIASES,
                  types: Iterable[str] = DEFAULT_EVENT_TYPES) -> dict[str, dict[str, Column]]:
    """For each raw table, the columns that can cost a row its place, and when their value is good enough to keep it."""
    def lower(name: str) -> Column:
        return F.lower(strip_text(F.col(name)))

    return {
        "agents": {"experience_years": F.coalesce(read_decimal(F.col("experience_years")), F.lit(0.0)) >= 0},
        "customers": {"email": F.col("email").contains("@")},
        "tickets": {"created_at": parse_text_time("created_at").isNotNull(), "status": lower("status").isin(list(statuses))},
        "ticket_events": {"event_time": parse_text_time("event_time").isNotNull(),
                          "event_type": map_values(lower("event_type"), aliases).isin(list(types))},
    }


def rejected_rows(raw: DataFrame, usable: Mapping[str, Column]) -> DataFrame:
    """The rows with at least one unusable value, whole and unchanged, plus ``rejected_for``: the columns at fault.

    Null counts as unusable unless the rule accepts it.  Rules of absent columns are skipped, as in cleaning.
    """
    faults = [F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)) for name, ok in usable.items() if name in raw.columns]
    return raw.withColumn("rejected_for", F.array_compact(F.array(*faults)).cast("array<string>")).where(F.size("rejected_for") > 0)


def list_faults(rejected: DataFrame, table: str, key: str, columns: Iterable[str]) -> DataFrame:
    """``table_name, key_value, column_name, raw_value, row_count``: one row for each key and column at fault.

    Rows that share a key are copies of one row; they are counted, not repeated.
    """
    faults = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("raw_value"))
                       for c in columns if c in rejected.columns])
    at_fault = F.filter(faults, lambda x: F.array_contains("rejected_for", x["column_name"]))
    return rejected.select(F.col(key).cast("long").alias("key_value"), F.inline(at_fault)).groupBy("key_value", "column_name").agg(
        F.min("raw_value").alias("raw_value"), F.count("*").alias("row_count")).select(
        F.lit(table).alias("table_name"), "key_value", "column_name", "raw_value", "row_count")
