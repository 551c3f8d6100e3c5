"""Explanation text per test ticket: summaries, prompts, narratives; text clean-up jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from escalade.functions.text import text_snippet, tidy_narrative
from escalade.operators import narratives as nar
from escalade.plans.common import Tables
from escalade.plans.frozen import FrozenContext


def text_snippets(spark: SparkSession, source: str, max_length: int = 100) -> DataFrame:
    """A short cleaned snippet of every event text."""
    ev = Tables(spark, source).ticket_events.select("event_id", "event_description").dropDuplicates(["event_id"])
    return ev.select("event_id", text_snippet(F.col("event_description"), max_length).alias("snippet"))


def tidy_narratives(spark: SparkSession, source: str) -> DataFrame:
    """Tidy each event text as if it were generated narrative text."""
    ev = Tables(spark, source).ticket_events.select("event_id", "event_description").dropDuplicates(["event_id"])
    return ev.select("event_id", tidy_narrative(F.col("event_description")).alias("narrative"))


def _summaries(ctx: FrozenContext) -> DataFrame:
    return ctx.top_factors().select("ticket_id", nar.factor_summary(F.col("top_features")).alias("feature_summary"))


def factor_summaries(spark: SparkSession, source: str) -> DataFrame:
    """Each test ticket's top factors worded as one line."""
    return _summaries(FrozenContext(spark, source))


def rule_narratives(spark: SparkSession, source: str) -> DataFrame:
    """Rule-based explanation sentence per test ticket."""
    s = _summaries(FrozenContext(spark, source))
    return s.select("ticket_id", nar.rule_narrative(F.col("feature_summary")).alias("narrative"))


def _prompts(ctx: FrozenContext, style: str) -> tuple[DataFrame, DataFrame]:
    summaries = _summaries(ctx).checkpoint()
    texts = nar.ticket_texts(ctx.tables.ticket_events, summaries)
    return nar.build_prompts(summaries, texts, style), summaries


def build_prompts(spark: SparkSession, source: str, style: str = "default") -> DataFrame:
    """Explanation prompt per test ticket from its summary and a snippet of its masked text."""
    return _prompts(FrozenContext(spark, source), style)[0]


def generate_ticket_narratives(spark: SparkSession, source: str, style: str = "default",
                               generator="template") -> DataFrame:
    """Generated, tidied narrative per test ticket, with rules where generation fails.

    The default is an offline stand-in; pass a model-backed one
    (a function from a list of prompts to a list of texts) for real text.
    """
    prompts, summaries = _prompts(FrozenContext(spark, source), style)
    return nar.generate_narratives(prompts, summaries, generator)
