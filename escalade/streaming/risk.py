"""Current risk of every ticket while its events arrive, with one alert per ticket."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from escalade.functions.times import parse_text_time
from escalade.operators.encoding import fixed_encoding
from escalade.operators.features import DEFAULT_AS_OF
from escalade.operators.monitoring import risk_band
from escalade.operators.scoring import FrozenModel
from escalade.operators.text import event_texts, sentiment_of_texts, without_neutral_words
from escalade.operators.upsert import activity_state, assemble_core, fold_state
from escalade.sources.batches import BatchTables
from escalade.sources.schemas import TICKET_EVENTS
from escalade.streaming.events import read_stream

SCHEMA = ("ticket_id long, num_transfers long, n_comments long, num_msgs_first_2h long, first_comment timestamp_ntz, last_comment timestamp_ntz, "
          "sentiment double, risk_score double, band string, alert_batch long")
TEXTS = "ticket_id long, event_id long, text string"
ALERTS = "ticket_id long, risk_score double, band string, alert_batch long"


class TicketRisk:
    """Folds batches of new events into one stored row per ticket.

    A row holds sums that later events are added to.  Sentiment depends on the
    order of a ticket's texts, so of each text the words that matter are kept,
    and a ticket with new text is read again from those.  ``tickets``,
    ``customers`` and ``agents`` are read whole, for tickets with new events.
    """

    def __init__(self, tables: BatchTables, tickets: DataFrame, customers: DataFrame, agents: DataFrame, lexicon: DataFrame,
                 model: FrozenModel, as_of: dt.datetime = DEFAULT_AS_OF, threshold: float = 0.5):
        self.tables, self.tickets, self.customers, self.agents, self.lexicon = tables, tickets, customers, agents, lexicon
        self.model, self.as_of, self.threshold = model, as_of, threshold
        self.created = tickets.select("ticket_id", parse_text_time("created_at").alias("created_at"))

    def update(self, events: DataFrame, batch: int) -> None:
        """Fold in events that no earlier batch held; a batch that counts already is left out."""
        if batch in self.tables.batches():
            return
        events = events.checkpoint()
        texts = event_texts(events).select("ticket_id", "event_id", without_neutral_words(F.col("text"), self.lexicon).alias("text")).checkpoint()
        delta = activity_state(events, self.created)
        # A ticket may have new text only; its sums stay as they are.
        delta = delta.join(texts.select("ticket_id").distinct(), "ticket_id", "full").na.fill(0, ["num_transfers", "n_comments", "num_msgs_first_2h"]).checkpoint()
        old = self.tables.read().join(delta.select("ticket_id"), "ticket_id", "left_semi").checkpoint()

        retold = texts.select("ticket_id").distinct()
        all_texts = self.tables.read_grown("texts", TEXTS).join(retold, "ticket_id", "left_semi").unionByName(texts)
        fresh = sentiment_of_texts(all_texts, self.lexicon).withColumnRenamed("sentiment", "fresh")
        state = fold_state(old, delta).join(old.select("ticket_id", "sentiment", "alert_batch"), "ticket_id", "left").join(fresh, "ticket_id", "left")
        state = state.withColumn("sentiment", F.coalesce("fresh", "sentiment")).drop("fresh").checkpoint()

        core = assemble_core(self.tickets, self.customers, self.agents, state.drop("sentiment", "alert_batch"), self.as_of, how="inner")
        inputs = fixed_encoding(core.join(state.where("sentiment is not null").select("ticket_id", "sentiment"), "ticket_id"))
        scores = inputs.select("ticket_id", self.model.score().alias("risk_score"))
        rows = state.join(scores, "ticket_id", "left").withColumn("band", risk_band(F.col("risk_score")))
        first = F.col("alert_batch").isNull() & (F.col("risk_score") >= self.threshold) & ~F.isnan("risk_score")
        rows = rows.withColumn("alert_batch", F.when(first, F.lit(batch).cast("long")).otherwise(F.col("alert_batch"))).checkpoint()
        alerts = rows.where(F.col("alert_batch") == batch).select("ticket_id", "risk_score", "band", "alert_batch")
        self.tables.write(batch, rows, texts=texts, alerts=alerts)

    def current(self) -> DataFrame:
        """``ticket_id, risk_score, band`` of each known ticket with text."""
        return self.tables.read().join(self.tickets.select("ticket_id"), "ticket_id", "left_semi").where("sentiment is not null").select("ticket_id", "risk_score", "band")

    def alerts(self) -> DataFrame:
        """One row for each ticket whose stored score ever reached the threshold, as it was then."""
        return self.tables.read_grown("alerts", ALERTS)


def stream_ticket_risk(spark: SparkSession, source: str, risk: TicketRisk, checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Read all events that are there as a stream, keep the stored rows current, and return them.

    Replayed events are dropped by their ``event_id``, which the checkpoint
    remembers.  After a stop the stream repeats the batch that did not count.
    ``checkpoint`` and the tables of ``risk`` belong together: keep or drop both.
    """
    events = read_stream(spark, source, "ticket_events", TICKET_EVENTS, max_files).dropDuplicates(["event_id"])
    query = events.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True).foreachBatch(risk.update).start()
    query.awaitTermination()
    return risk.current()
