"""Cleaning rules for the four raw ticket tables.

Each cleaner first applies ``basic_clean`` and then skips any rule whose
column is absent, so a narrower export still cleans.  All rules are column
expressions and filters: one narrow pass, no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from escalade.functions.text import redact_pii, strip_text, title_case
from escalade.functions.times import parse_text_time

DEFAULT_STATUSES = ("open", "closed", "pending", "resolved")
DEFAULT_EVENT_ALIASES = {"transfered": "transfer", "xfer": "transfer"}
DEFAULT_EVENT_TYPES = ("message", "transfer", "close", "escalate")

# A plain decimal number, optionally signed, optionally with an exponent.
DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def read_decimal(c: Column) -> Column:
    """The stripped text read as a decimal number, null when it is not one ('NaN' included)."""
    s = strip_text(c)
    return F.when(s.rlike(DECIMAL), s.try_cast("double"))


def basic_clean(df: DataFrame) -> DataFrame:
    """Drop rows that are entirely null and strip Unicode whitespace from text columns.

    A null stays null (it does not become the text ``None``).
    """
    text_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    return df.na.drop(how="all").select(
        *[strip_text(F.col(c)).alias(c) if c in text_cols else F.col(c) for c in df.columns]
    )


def clean_customers(df: DataFrame) -> DataFrame:
    """Lower-case email, keep rows whose email contains '@', title-case region."""
    df = basic_clean(df)
    if "email" in df.columns:
        df = df.withColumn("email", F.lower("email")).where(F.col("email").contains("@"))
    if "region" in df.columns:
        df = df.withColumn("region", title_case("region"))
    return df


def clean_agents(df: DataFrame) -> DataFrame:
    """Make experience a number (unreadable is 0), drop negative rows, title-case department."""
    df = basic_clean(df)
    if "experience_years" in df.columns:
        df = df.withColumn("experience_years", F.coalesce(read_decimal(F.col("experience_years")), F.lit(0.0)))
        df = df.where(F.col("experience_years") >= 0)
    if "department" in df.columns:
        df = df.withColumn("department", title_case("department"))
    return df


def clean_tickets(df: DataFrame, statuses: Iterable[str] = DEFAULT_STATUSES) -> DataFrame:
    """Drop rows without a real creation time, keep allowed statuses (lower-cased), title-case priority."""
    df = basic_clean(df)
    if "created_at" in df.columns:
        df = df.withColumn("created_at", parse_text_time("created_at")).where(F.col("created_at").isNotNull())
    if "status" in df.columns:
        df = df.withColumn("status", F.lower("status")).where(F.col("status").isin(list(statuses)))
    if "priority" in df.columns:
        df = df.withColumn("priority", title_case("priority"))
    return df


def map_values(c: Column, mapping: Mapping[str, str]) -> Column:
    """Replace values found in ``mapping``; others pass through."""
    if not mapping:
        return c
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.element_at(lookup, c), c)


def clean_ticket_events(df: DataFrame, aliases: Mapping[str, str] = DEFAULT_EVENT_ALIASES,
                        types: Iterable[str] = DEFAULT_EVENT_TYPES) -> DataFrame:
    """Drop rows without a real event time, normalise and filter types, mask contacts in text.

    Replayed rows are kept; deduplication is the caller's choice.
    """
    df = basic_clean(df)
    if "event_time" in df.columns:
        df = df.withColumn("event_time", parse_text_time("event_time")).where(F.col("event_time").isNotNull())
    if "event_type" in df.columns:
        df = df.withColumn("event_type", map_values(F.lower("event_type"), aliases))
        df = df.where(F.col("event_type").isin(list(types)))
    if "event_description" in df.columns:
        df = df.withColumn("event_description", redact_pii("event_description"))
    return df
