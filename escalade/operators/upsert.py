"""Keeping the core feature table current as event batches arrive.

Every activity feature is built from per-ticket sums, minima and maxima,
so a new batch is folded into a small per-ticket state table and only the
tickets the batch touches are recomputed.  The state table carries the highest
``event_id`` merged, so merging a batch twice changes nothing (batches are
ranges of ``event_id``).  It is written last: a run that stops before leaves
the old state, and merging the batch again gives the same feature rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from escalade.functions.times import parse_text_time
from escalade.operators.features import (CORE_COLUMNS, DEFAULT_AS_OF, early_message_count, enrich_tickets,
                                         event_activity, micros_between, response_gap, _ts_lit)
from escalade.sources.warehouse import Warehouse

STATE = "features_core_state"
CORE = "features_core"
NOTHING_MERGED = -(1 << 63)


def activity_state(events: DataFrame, created: DataFrame) -> DataFrame:
    """Per-ticket transfer and comment counts, first/last comment and early comments of ``events``."""
    act = event_activity(events)
    early = early_message_count(events, created)
    return act.join(early, "ticket_id", "full").select(
        "ticket_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                       for c in ("num_transfers", "n_comments", "num_msgs_first_2h")],
        "first_comment", "last_comment")


def fold_state(state: DataFrame, delta: DataFrame) -> DataFrame:
    """The state of the touched tickets after adding ``delta`` (both keyed by ``ticket_id``)."""
    a, b = state.alias("a"), delta.alias("b")
    j = b.join(a, "ticket_id", "left")
    return j.select("ticket_id",
                    *[(F.coalesce(F.col(f"a.{c}"), F.lit(0)) + F.col(f"b.{c}")).alias(c)
                      for c in ("num_transfers", "n_comments", "num_msgs_first_2h")],
                    F.least(F.col("a.first_comment"), F.col("b.first_comment")).alias("first_comment"),
                    F.greatest(F.col("a.last_comment"), F.col("b.last_comment")).alias("last_comment"))


def assemble_core(tickets: DataFrame, customers: DataFrame, agents: DataFrame, state: DataFrame,
                  as_of: dt.datetime = DEFAULT_AS_OF, how: str = "left") -> DataFrame:
    """Core feature rows from ticket facts and activity state (``how="inner"`` for touched tickets only)."""
    base = tickets.select("ticket_id", "customer_id", "agent_id", parse_text_time("created_at").alias("created_at"))
    n = F.coalesce("n_comments", F.lit(0))
    return enrich_tickets(base, customers, agents).join(state, "ticket_id", how).select(
        "ticket_id", (micros_between(F.col("created_at"), _ts_lit(as_of)) / 3.6e9).alias("ticket_age_hrs"),
        F.coalesce("num_transfers", F.lit(0)).cast("bigint").alias("num_transfers"),
        F.coalesce("num_msgs_first_2h", F.lit(0)).cast("bigint").alias("num_msgs_first_2h"),
        response_gap(F.col("first_comment"), F.col("last_comment"), n).alias("avg_response_time_secs"),
        "region", F.col("experience_years").cast("int").alias("experience_years"))


class CoreFeatureMerger:
    """Initial build and batch merges of ``features_core`` in a warehouse."""

    def __init__(self, warehouse: Warehouse, tickets: DataFrame, customers: DataFrame, agents: DataFrame,
                 as_of: dt.datetime = DEFAULT_AS_OF):
        self.wh, self.tickets, self.customers, self.agents, self.as_of = warehouse, tickets, customers, agents, as_of
        self.created = tickets.select("ticket_id", parse_text_time("created_at").alias("created_at"))

    def mark(self) -> int:
        """The highest ``event_id`` merged so far."""
        top = self.wh.read(STATE).agg(F.max("merged_to")).first()[0] if self.wh.exists(STATE) else None
        return NOTHING_MERGED if top is None else top

    def _publish(self, core: DataFrame, state: DataFrame, events: DataFrame) -> DataFrame:
        top = events.agg(F.max("event_id")).first()[0]
        out = self.wh.replace(CORE, core, sort_by="ticket_id")
        self.wh.replace(STATE, state.withColumn("merged_to", F.lit(top).cast("bigint")), sort_by="ticket_id")
        return out

    def initial(self, events: DataFrame) -> DataFrame:
        """Build state and features from a first load of events."""
        state = activity_state(events, self.created).checkpoint()
        return self._publish(assemble_core(self.tickets, self.customers, self.agents, state, self.as_of), state, events)

    def merge(self, batch: DataFrame) -> DataFrame:
        """Fold a batch into the state and rewrite only the touched tickets' rows."""
        new = batch.where(F.col("event_id") > F.lit(self.mark()))
        delta = activity_state(new, self.created).checkpoint()
        if delta.isEmpty():
            return self.wh.read(CORE)
        state = self.wh.read(STATE).drop("merged_to")
        touched = fold_state(state, delta)
        new_state = state.join(delta.select("ticket_id"), "ticket_id", "left_anti").unionByName(touched).checkpoint()
        rows = assemble_core(self.tickets, self.customers, self.agents, touched, self.as_of, how="inner")
        core = self.wh.read(CORE)
        new_core = core.join(delta.select("ticket_id"), "ticket_id", "left_anti").unionByName(rows).checkpoint()
        return self._publish(new_core, new_state, new).select(*CORE_COLUMNS)
