"""Per-ticket activity features and the escalation label.

``features_core`` builds one row per ticket: age, transfers, comments in the
first two hours and the mean gap between comments, plus the customer's
region and the agent's experience.  Events are deduplicated by ``event_id``
and aggregated per ticket before any join, with partial aggregation on the
map side, so a ticket holding a large share of all events (an outage ticket
with automated updates) never becomes one large group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from escalade.functions.times import parse_text_time
from escalade.operators.cleaning import read_decimal

DEFAULT_AS_OF = dt.datetime(2025, 1, 1)
TRANSFER_TYPE = "Updated"
COMMENT_TYPE = "Commented"
EARLY_HOURS = 2

CORE_COLUMNS = ["ticket_id", "ticket_age_hrs", "num_transfers", "num_msgs_first_2h",
                "avg_response_time_secs", "region", "experience_years"]


def _ts_lit(t: dt.datetime) -> Column:
    return F.lit(t.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end`` (both ``timestamp_ntz``)."""
    return F.timestamp_diff("MICROSECOND", start, end)


def ticket_age(tickets: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Fractional hours from each ticket's creation to ``as_of``; null for an unreadable time."""
    created = parse_text_time("created_at") if dict(tickets.dtypes)["created_at"] == "string" else F.col("created_at")
    return tickets.select("ticket_id", (micros_between(created, _ts_lit(as_of)) / 3.6e9).alias("ticket_age_hrs"))


def valid_events(events: DataFrame, transfer_type: str = TRANSFER_TYPE, comment_type: str = COMMENT_TYPE) -> DataFrame:
    """One row per ``event_id`` with a readable time: ``event_id, ticket_id, kind, t``.

    ``kind`` is for ``is_transfer`` and ``is_comment``; type matches are exact
    (case and spaces matter).  Rows without text are told apart by hashing, not by sorting.
    """
    event_type = F.col("event_type")
    kind = event_type.eqNullSafe(transfer_type).cast("int") + 2 * event_type.eqNullSafe(comment_type).cast("int")
    return (events.select("event_id", "ticket_id", kind.alias("kind"), parse_text_time("event_time").alias("t"))
            .where(F.col("t").isNotNull() & F.col("ticket_id").isNotNull())
            .dropDuplicates(["event_id"]))


def is_transfer() -> Column:
    return F.col("kind").bitwiseAND(1) != 0


def is_comment() -> Column:
    return F.col("kind").bitwiseAND(2) != 0


def event_activity(events: DataFrame, transfer_type: str = TRANSFER_TYPE,
                   comment_type: str = COMMENT_TYPE) -> DataFrame:
    """Transfers, comment count and first/last comment time per ticket, in one aggregate."""
    return valid_events(events, transfer_type, comment_type).groupBy("ticket_id").agg(
        F.count_if(is_transfer()).alias("num_transfers"),
        F.count_if(is_comment()).alias("n_comments"),
        F.min(F.when(is_comment(), F.col("t"))).alias("first_comment"),
        F.max(F.when(is_comment(), F.col("t"))).alias("last_comment"),
    )


def response_gap(first: Column, last: Column, n: Column) -> Column:
    """Mean gap between comments in seconds: (last - first) / (n - 1), or -1 for fewer than two."""
    return F.when(n > 1, micros_between(first, last) / 1e6 / (n - 1)).otherwise(F.lit(-1.0))


def early_message_count(events: DataFrame, created: DataFrame, comment_type: str = COMMENT_TYPE,
                        hours: int = EARLY_HOURS) -> DataFrame:
    """Comments at or before creation + ``hours`` per ticket; earlier comments count too.

    ``created`` holds ``ticket_id, created_at`` (one row per ticket).  Comments
    are first counted per (ticket, time), then matched to the creation time by
    a join that Spark splits for tickets with very many comments.
    """
    comments = (valid_events(events, comment_type=comment_type).where(is_comment())
                .groupBy("ticket_id", "t").agg(F.count("*").alias("n")))
    matched = comments.join(created.where(F.col("created_at").isNotNull()), "ticket_id")
    limit = F.col("created_at") + F.make_dt_interval(F.lit(0), F.lit(hours))
    return matched.groupBy("ticket_id").agg(
        F.sum(F.when(F.col("t") <= limit, F.col("n")).otherwise(0)).alias("num_msgs_first_2h"))


def agent_experience(agents: DataFrame) -> DataFrame:
    """Each agent's experience text read as a number, truncated toward zero; unreadable is 0."""
    years = F.coalesce(read_decimal(F.col("experience_years")).try_cast("int"), F.lit(0))
    return agents.select("agent_id", years.alias("experience_years")).dropDuplicates(["agent_id"])


def enrich_tickets(tickets: DataFrame, customers: DataFrame, agents: DataFrame) -> DataFrame:
    """Add the customer's raw region (``unknown`` if absent) and the agent's experience (0 if absent)."""
    region = customers.select("customer_id", "region").dropDuplicates(["customer_id"])
    return (tickets.join(region, "customer_id", "left")
            .join(agent_experience(agents), "agent_id", "left")
            .withColumn("region", F.coalesce("region", F.lit("unknown")))
            .withColumn("experience_years", F.coalesce("experience_years", F.lit(0))))


def features_core(tickets: DataFrame, events: DataFrame, customers: DataFrame, agents: DataFrame,
                  as_of: dt.datetime = DEFAULT_AS_OF, check_empty: bool = True) -> DataFrame:
    """One activity feature row per ticket.

    Missing counts become 0 and a missing comment gap -1.  Fails when tickets
    or events are empty, as features over nothing are a broken load.
    """
    if check_empty and (tickets.isEmpty() or events.isEmpty()):
        raise ValueError("features_core needs non-empty tickets and ticket_events")
    base = tickets.select("ticket_id", "customer_id", "agent_id",
                          parse_text_time("created_at").alias("created_at"))
    early = early_message_count(events, base.select("ticket_id", "created_at"))
    age = micros_between(F.col("created_at"), _ts_lit(as_of)) / 3.6e9
    out = (enrich_tickets(base, customers, agents)
           .join(event_activity(events), "ticket_id", "left")
           .join(early, "ticket_id", "left")
           .select(
               "ticket_id",
               age.alias("ticket_age_hrs"),
               F.coalesce("num_transfers", F.lit(0)).cast("bigint").alias("num_transfers"),
               F.coalesce("num_msgs_first_2h", F.lit(0)).cast("bigint").alias("num_msgs_first_2h"),
               response_gap(F.col("first_comment"), F.col("last_comment"),
                            F.coalesce("n_comments", F.lit(0))).alias("avg_response_time_secs"),
               "region",
               F.col("experience_years").cast("int").alias("experience_years"),
           ))
    return out


def escalation_label(tickets: DataFrame, closed: str = "Closed") -> DataFrame:
    """Label 0 when the raw status is exactly ``closed``, else 1 (a null status included).

    The label means "not closed"; callers with a real escalation flag pass
    their own label column instead.
    """
    return tickets.select("ticket_id", (~F.col("status").eqNullSafe(closed)).cast("int").alias("escalated_flag"))


def derived_features(df: DataFrame) -> DataFrame:
    """Add age x transfers and early messages per second of response gap (0 unless the gap is positive).

    Each needs its inputs; a frame without them is returned unchanged, and a
    null input gives a null result.
    """
    cols = set(df.columns)
    if {"ticket_age_hrs", "num_transfers"} <= cols:
        df = df.withColumn("age_transfers_interaction", F.col("ticket_age_hrs") * F.col("num_transfers"))
    if {"num_msgs_first_2h", "avg_response_time_secs"} <= cols:
        gap, msgs = F.col("avg_response_time_secs"), F.col("num_msgs_first_2h")
        df = df.withColumn("msgs_per_response_ratio",
                           F.when(gap.isNull() | msgs.isNull(), F.lit(None).cast("double"))
                           .when(gap > 0, msgs / gap).otherwise(F.lit(0.0)))
    return df
