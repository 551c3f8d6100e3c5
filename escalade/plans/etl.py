"""Cleaning the raw ticket tables, the ETL audit trail and raw-table checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from escalade.operators import cleaning, quality, rejects
from escalade.plans.common import Tables, warehouse_for

RAW_TABLES = ("agents", "customers", "tickets", "ticket_events")
PRIMARY_KEYS = {"agents": "agent_id", "customers": "customer_id", "tickets": "ticket_id",
                "ticket_events": "event_id"}
FOREIGN_KEYS = [("tickets", "customer_id", "customers"), ("tickets", "agent_id", "agents"),
                ("ticket_events", "ticket_id", "tickets")]
CLEANERS = {"agents": cleaning.clean_agents, "customers": cleaning.clean_customers,
            "tickets": cleaning.clean_tickets, "ticket_events": cleaning.clean_ticket_events}


def clean_customers(spark: SparkSession, source: str) -> DataFrame:
    """Cleaned customers: stripped text, lower-case usable emails, title-case regions."""
    return cleaning.clean_customers(Tables(spark, source).customers)


def clean_agents(spark: SparkSession, source: str) -> DataFrame:
    """Cleaned agents: numeric, non-negative experience and title-case departments."""
    return cleaning.clean_agents(Tables(spark, source).agents)


def clean_tickets(spark: SparkSession, source: str, statuses=cleaning.DEFAULT_STATUSES) -> DataFrame:
    """Cleaned tickets: real creation times, allowed lower-case statuses, title-case priorities."""
    return cleaning.clean_tickets(Tables(spark, source).tickets, statuses)


def clean_ticket_events(spark: SparkSession, source: str, aliases=cleaning.DEFAULT_EVENT_ALIASES,
                        types=cleaning.DEFAULT_EVENT_TYPES) -> DataFrame:
    """Cleaned events: real times, normalised allowed types, masked phone numbers and emails."""
    return cleaning.clean_ticket_events(Tables(spark, source).ticket_events, aliases, types)


def run_ticket_etl(spark: SparkSession, source: str, run_time: dt.datetime | None = None,
                   warehouse=None) -> DataFrame:
    """Clean the four raw tables, replace each ``*_clean`` table and append audit rows.

    Rows before are counted on the raw table and rows after on the stored
    cleaned table; Parquet answers both from file metadata.  The audit table ``etl_logs``
    gains one row per table and run and is created on first use.
    """
    run_time = run_time or dt.datetime(2025, 1, 1)
    wh = warehouse_for(spark, warehouse)
    t = Tables(spark, source)
    audit = []
    for name in RAW_TABLES:
        raw = getattr(t, name)
        stored = wh.replace(f"{name}_clean", CLEANERS[name](raw))
        # Parquet answers both counts from file footers.
        audit.append((name, raw.count(), stored.count()))
    log = spark.createDataFrame(
        [(n, b, a, run_time) for n, b, a in audit],
        "table_name string, rows_before bigint, rows_after bigint, run_time timestamp_ntz")
    wh.append("etl_logs", log.select("table_name", F.col("rows_after").alias("rows_inserted"), "run_time"))
    return log


def quarantine_rejected_rows(spark: SparkSession, source: str, warehouse=None) -> DataFrame:
    """Store the raw rows that cleaning drops as ``*_rejected`` tables, and list the values at fault.

    The stored rows keep all their columns as they came, so that they can be mended and loaded again.
    """
    wh = warehouse_for(spark, warehouse)
    t = Tables(spark, source)
    out = None
    for name, usable in rejects.usable_values().items():
        stored = wh.replace(f"{name}_rejected", rejects.rejected_rows(getattr(t, name), usable))
        faults = rejects.list_faults(stored, name, PRIMARY_KEYS[name], usable)
        out = faults if out is None else out.union(faults)
    return out


def key_violations(spark: SparkSession, source: str) -> DataFrame:
    """Null or repeated primary keys and orphan foreign keys across the four raw tables."""
    t = Tables(spark, source)
    return quality.key_violations({n: getattr(t, n) for n in RAW_TABLES}, PRIMARY_KEYS, FOREIGN_KEYS)


def raw_missing_profile(spark: SparkSession, source: str) -> DataFrame:
    """Null counts and percentages for every column of the four raw tables."""
    t = Tables(spark, source)
    parts = [quality.missing_profile(getattr(t, n), n) for n in RAW_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference statements (DuckDB dialect) of the cleaners and checks, for tests.
_WS = r"[\s\x{0B}\x{85}\p{Z}]"
_TIME = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"


def _strip_sql(e: str) -> str:
    return f"regexp_replace({e}, '^{_WS}+|{_WS}+$', '', 'g')"


def _title_sql(e: str) -> str:
    low = f"lower({e})"
    return (f"CASE WHEN {e} IS NULL THEN NULL ELSE array_to_string(list_transform(range(1, length({low}) + 1), "
            f"lambda i: CASE WHEN i = 1 OR NOT regexp_matches(substring({low}, i - 1, 1), '\\p{{L}}') "
            f"THEN upper(substring({low}, i, 1)) ELSE substring({low}, i, 1) END), '') END")


def _time_sql(e: str) -> str:
    s = _strip_sql(e)
    return (f"CASE WHEN regexp_matches({s}, '{_TIME}') AND NOT starts_with({s}, '0000') "
            f"THEN try_cast(replace({s}, 'T', ' ') AS TIMESTAMP) END")


def _redact_sql(e: str) -> str:
    phone = r"'(^|[^\p{L}\p{N}_])(\p{Nd}{10})($|[^\p{L}\p{N}_])'"
    once = f"regexp_replace({e}, {phone}, '\\1[PHONE]\\3', 'g')"
    twice = f"regexp_replace({once}, {phone}, '\\1[PHONE]\\3', 'g')"
    return f"regexp_replace({twice}, '[^\\s\\x{{0B}}\\x{{85}}\\p{{Z}}]*@[^\\s\\x{{0B}}\\x{{85}}\\p{{Z}}]*', '[EMAIL]', 'g')"


_NOT_ALL_NULL = {
    "customers": "NOT (customer_id IS NULL AND name IS NULL AND email IS NULL AND region IS NULL)",
    "agents": "NOT (agent_id IS NULL AND name IS NULL AND department IS NULL AND experience_years IS NULL)",
    "tickets": ("NOT (ticket_id IS NULL AND customer_id IS NULL AND agent_id IS NULL AND subject IS NULL "
                "AND status IS NULL AND priority IS NULL AND created_at IS NULL)"),
    "ticket_events": ("NOT (event_id IS NULL AND ticket_id IS NULL AND event_type IS NULL "
                      "AND event_description IS NULL AND event_time IS NULL)"),
}

CLEAN_CUSTOMERS_SQL = f"""
SELECT customer_id, name, email, {_title_sql('region')} AS region FROM (
  SELECT customer_id, {_strip_sql('name')} AS name, lower({_strip_sql('email')}) AS email,
         {_strip_sql('region')} AS region
  FROM customers WHERE {_NOT_ALL_NULL['customers']})
WHERE contains(email, '@')
"""

CLEAN_AGENTS_SQL = f"""
SELECT agent_id, name, {_title_sql('department')} AS department, experience_years FROM (
  SELECT agent_id, {_strip_sql('name')} AS name, {_strip_sql('department')} AS department,
         coalesce(CASE WHEN regexp_matches({_strip_sql('experience_years')},
                                           '^[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?$')
                       THEN CAST({_strip_sql('experience_years')} AS DOUBLE) END, 0.0) AS experience_years
  FROM agents WHERE {_NOT_ALL_NULL['agents']})
WHERE experience_years >= 0
"""

CLEAN_TICKETS_SQL = f"""
SELECT ticket_id, customer_id, agent_id, subject, status, {_title_sql('priority')} AS priority, created_at FROM (
  SELECT ticket_id, customer_id, agent_id, {_strip_sql('subject')} AS subject,
         lower({_strip_sql('status')}) AS status, {_strip_sql('priority')} AS priority,
         {_time_sql('created_at')} AS created_at
  FROM tickets WHERE {_NOT_ALL_NULL['tickets']})
WHERE created_at IS NOT NULL AND status IN ('open', 'closed', 'pending', 'resolved')
"""

CLEAN_TICKET_EVENTS_SQL = f"""
SELECT event_id, ticket_id, event_type, {_redact_sql('event_description')} AS event_description, event_time FROM (
  SELECT event_id, ticket_id,
         CASE lower({_strip_sql('event_type')}) WHEN 'transfered' THEN 'transfer' WHEN 'xfer' THEN 'transfer'
              ELSE lower({_strip_sql('event_type')}) END AS event_type,
         {_strip_sql('event_description')} AS event_description,
         {_time_sql('event_time')} AS event_time
  FROM ticket_events WHERE {_NOT_ALL_NULL['ticket_events']})
WHERE event_time IS NOT NULL AND event_type IN ('message', 'transfer', 'close', 'escalate')
"""

KEY_VIOLATIONS_SQL = """
SELECT table_name, column_name, CASE WHEN k IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS violation,
       CAST(k AS BIGINT) AS key_value, CAST(n AS BIGINT) AS row_count FROM (
  SELECT 'agents' AS table_name, 'agent_id' AS column_name, agent_id AS k, count(*) AS n FROM agents GROUP BY agent_id
  UNION ALL SELECT 'customers', 'customer_id', customer_id, count(*) FROM customers GROUP BY customer_id
  UNION ALL SELECT 'tickets', 'ticket_id', ticket_id, count(*) FROM tickets GROUP BY ticket_id
  UNION ALL SELECT 'ticket_events', 'event_id', event_id, count(*) FROM ticket_events GROUP BY event_id)
WHERE k IS NULL OR n > 1
UNION ALL
SELECT 'tickets', 'customer_id', 'orphan', customer_id, count(*) FROM tickets
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
GROUP BY customer_id
UNION ALL
SELECT 'tickets', 'agent_id', 'orphan', agent_id, count(*) FROM tickets
WHERE agent_id IS NOT NULL AND agent_id NOT IN (SELECT agent_id FROM agents WHERE agent_id IS NOT NULL)
GROUP BY agent_id
UNION ALL
SELECT 'ticket_events', 'ticket_id', 'orphan', ticket_id, count(*) FROM ticket_events
WHERE ticket_id IS NOT NULL AND ticket_id NOT IN (SELECT ticket_id FROM tickets WHERE ticket_id IS NOT NULL)
GROUP BY ticket_id
"""


def _profile_sql(table: str, cols: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS row_count, "
        f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count, "
        f"100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*) AS null_pct FROM {table}" for c in cols)


RAW_MISSING_PROFILE_SQL = " UNION ALL ".join([
    _profile_sql("agents", ["agent_id", "name", "department", "experience_years"]),
    _profile_sql("customers", ["customer_id", "name", "email", "region"]),
    _profile_sql("tickets", ["ticket_id", "customer_id", "agent_id", "subject", "status", "priority", "created_at"]),
    _profile_sql("ticket_events", ["event_id", "ticket_id", "event_type", "event_description", "event_time"]),
])
