"""Phrases that recur in escalated tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def phrase_statistics(documents: DataFrame, tickets: DataFrame) -> DataFrame:
    """How often each two-word phrase occurs in tickets, and in escalated ones.

    ``documents`` has ``ticket_id, document`` in lower case; ``tickets`` has
    ``ticket_id, customer_id, escalated_flag`` and names the tickets that
    count.  Words are runs of ASCII letters, whatever stands between them.  One
    row per phrase: ``phrase, ticket_count, customer_count, escalated_count,
    expected_count``; ``expected_count`` is what the phrase's tickets would
    have of escalations if they were like all others.
    """
    share = tickets.agg(F.avg((F.col("escalated_flag") == 1).cast("double"))).first()[0]
    words = documents.select("ticket_id", F.regexp_extract_all("document", F.lit("[a-z]+"), 0).alias("w"))
    pairs = F.zip_with(F.slice("w", F.lit(1), F.greatest(F.size("w") - 1, F.lit(0))), F.slice("w", F.lit(2), F.greatest(F.size("w") - 1, F.lit(0))),
                       lambda a, b: F.concat_ws(" ", a, b))
    rows = words.select("ticket_id", F.array_distinct(pairs).alias("phrases")).join(tickets, "ticket_id")
    rows = rows.select(F.explode("phrases").alias("phrase"), "customer_id", "escalated_flag")
    # First per customer, so that a phrase which nearly all tickets hold is counted in many tasks.
    each = rows.groupBy("phrase", "customer_id").agg(F.count("*").alias("n"), F.count_if(F.col("escalated_flag") == 1).alias("escalated"))
    return each.groupBy("phrase").agg(
        F.sum("n").alias("ticket_count"), F.count("customer_id").alias("customer_count"), F.sum("escalated").alias("escalated_count"),
        (F.sum("n") * F.lit(share)).alias("expected_count"))
