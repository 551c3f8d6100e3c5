"""Stream jobs over a folder of raw tables, with their outputs in a warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from escalade.operators.scoring import load_models
from escalade.plans.common import Tables, warehouse_for
from escalade.plans.frozen import SCORING_MODEL, FrozenContext
from escalade.streaming import events as ev_stream
from escalade.sources.batches import BatchTables
from escalade.streaming import risk as risk_stream
from escalade.streaming import scoring as sc_stream


def stream_clean_ticket_events(spark: SparkSession, source: str, warehouse=None) -> DataFrame:
    """Clean events as they land into ``ticket_events_clean``, each ``event_id`` once."""
    wh = warehouse_for(spark, warehouse)
    return ev_stream.stream_clean_ticket_events(spark, source, wh.path("ticket_events_clean"),
                                                wh.path("_checkpoints/ticket_events_clean"))


def score_requests_stream(spark: SparkSession, source: str, warehouse=None) -> DataFrame:
    """Score arriving requests into ``scored_requests_stream`` with stored factors of their ticket.

    The factors are those of the test tickets under the scoring model,
    published first as table ``ticket_factors``.
    """
    wh = warehouse_for(spark, warehouse)
    t = Tables(spark, source)
    factors = wh.replace("ticket_factors", FrozenContext(spark, source).top_factors()
                         .select("ticket_id", "top_features"), sort_by="ticket_id")
    models = load_models(t.score_models, t.tree_nodes)
    return sc_stream.score_requests_stream(spark, source, models, factors, wh.path("scored_requests_stream"),
                                           wh.path("_checkpoints/scored_requests_stream"))


def ticket_risk(spark: SparkSession, source: str, folder: str, buckets: int = 32) -> risk_stream.TicketRisk:
    """The current risk table in ``folder``, for the tickets of ``source``."""
    t = Tables(spark, source)
    model = load_models(t.score_models, t.tree_nodes)[SCORING_MODEL]
    return risk_stream.TicketRisk(BatchTables(spark, folder, risk_stream.SCHEMA, buckets=buckets), t.tickets, t.customers, t.agents, t.lexicon, model)


def stream_ticket_risk(spark: SparkSession, source: str, warehouse=None) -> DataFrame:
    """Keep score and band of every ticket current while events arrive, and alert once per ticket.

    The tables ``ticket_risk/rows`` and ``ticket_risk/alerts`` hold the outcome.
    """
    wh = warehouse_for(spark, warehouse)
    return risk_stream.stream_ticket_risk(spark, source, ticket_risk(spark, source, wh.path("ticket_risk")), wh.path("_checkpoints/ticket_risk"))
