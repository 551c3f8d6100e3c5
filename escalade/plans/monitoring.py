"""Worklists, headline figures, ticket cards and exports over the scored tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from escalade.sources.warehouse import CSV
from escalade.operators import monitoring as mon
from escalade.operators import narratives as nar
from escalade.operators.attribution import attach_explanations
from escalade.plans.common import warehouse_for
from escalade.plans.frozen import FrozenContext


def _scored(spark, source) -> tuple[FrozenContext, DataFrame]:
    ctx = FrozenContext(spark, source)
    return ctx, ctx.scored_tickets()


def at_risk_tickets(spark: SparkSession, source: str, threshold: float = 0.5, statuses=mon.ALL,
                    priorities=mon.ALL) -> DataFrame:
    """Scored tickets at or above the threshold, optionally by status and priority."""
    _, scored = _scored(spark, source)
    return mon.at_risk_tickets(scored, threshold, statuses, priorities).select(
        "ticket_id", "risk_score", "status", "priority")


def risk_bands(spark: SparkSession, source: str) -> DataFrame:
    """High, Medium or Low risk per scored ticket."""
    _, scored = _scored(spark, source)
    return scored.select("ticket_id", "risk_score", mon.risk_band(F.col("risk_score")).alias("band"))


def risk_kpis(spark: SparkSession, source: str) -> DataFrame:
    """Total, at-risk count and share, mean at-risk score and high-risk count."""
    return mon.risk_kpis(_scored(spark, source)[1])


def risk_distribution(spark: SparkSession, source: str) -> DataFrame:
    """Histogram of all scores over three right-closed bins."""
    return mon.risk_distribution(_scored(spark, source)[1])


def filter_values(spark: SparkSession, source: str) -> DataFrame:
    """Distinct statuses and priorities of the scored tickets."""
    return mon.filter_values(_scored(spark, source)[1])


def risk_worklist(spark: SparkSession, source: str, limit: int | None = None, threshold: float = 0.5,
                  statuses=mon.ALL, priorities=mon.ALL) -> DataFrame:
    """Ranked at-risk tickets with band, status, priority and creation date."""
    _, scored = _scored(spark, source)
    return mon.risk_worklist(mon.at_risk_tickets(scored, threshold, statuses, priorities), limit)


def ticket_detail(spark: SparkSession, source: str, ticket_ids: list[int] | None = None) -> DataFrame:
    """Detail card per scored ticket: score, distance from 0.5, facts, narrative and factors."""
    ctx, scored = _scored(spark, source)
    if ticket_ids is not None:
        wanted = spark.createDataFrame([(int(i),) for i in ticket_ids], "ticket_id bigint")
        scored = scored.join(wanted, "ticket_id", "left_semi")
    factors = ctx.top_factors()
    narrative = factors.select("ticket_id", nar.rule_narrative(nar.factor_summary(F.col("top_features")))
                               .alias("narrative"))
    card = attach_explanations(scored, factors).join(narrative, "ticket_id", "left")
    return card.select("ticket_id", "risk_score", F.abs(F.col("risk_score") - 0.5).alias("distance"),
                       "status", "priority", mon.created_date(F.col("created_at")).alias("created_date"),
                       "agent_id", F.lit("N/A").alias("customer_tier"), "narrative", "top_features")


def export_risk_worklist(spark: SparkSession, source: str, warehouse=None) -> DataFrame:
    """Write the worklist and all scored tickets as CSV and Snappy Parquet; read the worklist back."""
    wh = warehouse_for(spark, warehouse)
    _, scored = _scored(spark, source)
    worklist = mon.risk_worklist(mon.at_risk_tickets(scored), None).checkpoint()
    everything = scored.select("ticket_id", "risk_score", mon.risk_band(F.col("risk_score")).alias("band"),
                               "status", "priority", mon.created_date(F.col("created_at")).alias("created_date"))
    for name, df in (("risk_worklist", worklist), ("scored_tickets", everything)):
        df.write.mode("overwrite").options(**CSV).csv(wh.path(f"exports/{name}_csv"))
        df.write.mode("overwrite").option("compression", "snappy").parquet(wh.path(f"exports/{name}_parquet"))
    return spark.read.schema(worklist.schema).parquet(wh.path("exports/risk_worklist_parquet"))
