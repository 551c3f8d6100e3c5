"""Sharing out tickets evenly among agents with as few moves as possible."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from escalade.operators.monitoring import global_positions
from escalade.operators.running import running_sums
from escalade.session import shared_dir

#: Free places are written out in runs of so many, so that no row grows with the number of tickets.
RUN = 10_000


def share_evenly(tickets: DataFrame, agents: DataFrame) -> DataFrame:
    """``ticket_id, from_agent_id, to_agent_id``: who shall have each ticket so that loads differ by at most one.

    The agents with most tickets get the larger shares, which keeps as many
    tickets as possible where they are.  An agent keeps the tickets with the
    smallest ids, up to that share; the others, and those of unknown agents or
    of none, fill the free places in order of their ids.  Without agents, nobody gets a ticket.

    ``tickets`` holds each ``ticket_id`` once.  One agent may hold any part of
    them: tickets are numbered in ranges, and no task sees all of an agent's.
    """
    shared_dir(tickets.sparkSession)
    tickets = tickets.select("ticket_id", "agent_id").checkpoint()
    agents = agents.select("agent_id").where("agent_id is not null").distinct()
    n_tickets, n_agents = tickets.count(), agents.count()
    whose = F.col("agent_id").alias("from_agent_id")
    if not n_agents:
        return tickets.select("ticket_id", whose, F.lit(None).cast("long").alias("to_agent_id"))

    loads = agents.join(tickets.groupBy("agent_id").agg(F.count("*").alias("load")), "agent_id", "left").fillna(0, "load")
    extra = (F.col("position") <= n_tickets % n_agents).cast("long")
    shares = global_positions(loads, [F.col("load").desc(), F.col("agent_id")]).select(
        "agent_id", "load", (F.lit(n_tickets // n_agents) + extra).alias("share"))

    numbered = running_sums(tickets.withColumn("one", F.lit(1)), "agent_id", "ticket_id", ["one"])
    numbered = numbered.join(shares.select("agent_id", "share"), "agent_id", "left")
    stays = F.coalesce(F.col("one_before") < F.col("share"), F.lit(False))
    moving = global_positions(numbered.where(~stays).select("ticket_id", "agent_id"), [F.col("ticket_id")])

    free = shares.withColumn("free", F.col("share") - F.col("load")).where("free > 0").withColumn("all", F.lit(0))
    free = running_sums(free.select("all", "agent_id", "free"), "all", "agent_id", ["free"])
    runs = free.select("agent_id", "free", "free_before", F.explode(F.sequence(F.lit(1).cast("long"), "free", F.lit(RUN).cast("long"))).alias("first"))
    places = runs.select(F.col("agent_id").alias("to_agent_id"), F.explode(F.sequence(
        F.col("free_before") + F.col("first"), F.col("free_before") + F.least(F.col("first") + RUN - 1, "free"))).alias("position"))
    moved = moving.join(places, "position").select("ticket_id", whose, "to_agent_id")
    return numbered.where(stays).select("ticket_id", whose, F.col("agent_id").alias("to_agent_id")).union(moved)
