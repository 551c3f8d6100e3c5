"""Building and publishing the per-ticket core feature table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from escalade.operators.features import DEFAULT_AS_OF, features_core
from escalade.plans.common import Tables, warehouse_for
from escalade.sources.schemas import FEATURES_CORE


def core_features(spark: SparkSession, source: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Core features of every ticket from the raw tables (not published)."""
    t = Tables(spark, source)
    return features_core(t.tickets, t.ticket_events, t.customers, t.agents, as_of=as_of)


def build_core_features(spark: SparkSession, source: str, as_of: dt.datetime = DEFAULT_AS_OF,
                        warehouse=None) -> DataFrame:
    """Build the core features and replace table ``features_core``; returns the stored table."""
    wh = warehouse_for(spark, warehouse)
    return wh.replace("features_core", core_features(spark, source, as_of), sort_by="ticket_id") \
        .select(*[f.name for f in FEATURES_CORE.fields])


# Reference statement of the core features over the raw tables, for checks.
CORE_FEATURES_SQL = r"""
WITH tk AS (
  SELECT ticket_id, customer_id, agent_id,
         CASE WHEN regexp_matches(s, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$')
                   AND NOT starts_with(s, '0000')
              THEN try_cast(replace(s, 'T', ' ') AS TIMESTAMP) END AS created_at
  FROM (SELECT *, regexp_replace(created_at, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS s FROM tickets)
), ev AS (
  SELECT DISTINCT event_id, ticket_id, event_type, ts FROM (
    SELECT event_id, ticket_id, event_type,
           CASE WHEN regexp_matches(s, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$')
                     AND NOT starts_with(s, '0000')
                THEN try_cast(replace(s, 'T', ' ') AS TIMESTAMP) END AS ts
    FROM (SELECT *, regexp_replace(event_time, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS s FROM ticket_events))
  WHERE ts IS NOT NULL AND ticket_id IS NOT NULL
), act AS (
  SELECT ticket_id,
         count(*) FILTER (WHERE event_type = 'Updated') AS n_tr,
         count(*) FILTER (WHERE event_type = 'Commented') AS n_c,
         min(ts) FILTER (WHERE event_type = 'Commented') AS fc,
         max(ts) FILTER (WHERE event_type = 'Commented') AS lc
  FROM ev GROUP BY ticket_id
), early AS (
  SELECT ev.ticket_id, count(*) AS n FROM ev JOIN tk USING (ticket_id)
  WHERE ev.event_type = 'Commented' AND ev.ts <= tk.created_at + INTERVAL 2 HOUR
  GROUP BY ev.ticket_id
), ag AS (
  SELECT agent_id, any_value(x) AS x FROM (
    SELECT agent_id, regexp_replace(experience_years, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS x FROM agents)
  GROUP BY agent_id
)
SELECT tk.ticket_id,
       date_diff('microsecond', tk.created_at, TIMESTAMP '2025-01-01 00:00:00') / 3.6e9 AS ticket_age_hrs,
       CAST(coalesce(act.n_tr, 0) AS BIGINT) AS num_transfers,
       CAST(coalesce(early.n, 0) AS BIGINT) AS num_msgs_first_2h,
       CASE WHEN coalesce(act.n_c, 0) > 1
            THEN date_diff('microsecond', act.fc, act.lc) / 1e6 / (act.n_c - 1) ELSE -1.0 END
         AS avg_response_time_secs,
       coalesce(c.region, 'unknown') AS region,
       coalesce(CASE WHEN regexp_matches(ag.x, '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$')
                     THEN try_cast(trunc(CAST(ag.x AS DOUBLE)) AS INTEGER) END, 0) AS experience_years
FROM tk
LEFT JOIN act USING (ticket_id)
LEFT JOIN early USING (ticket_id)
LEFT JOIN (SELECT customer_id, any_value(region) AS region FROM customers GROUP BY customer_id) c
  ON tk.customer_id = c.customer_id
LEFT JOIN ag ON tk.agent_id = ag.agent_id
"""
