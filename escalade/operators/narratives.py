"""Readable explanations: factor summaries, prompts, generated and rule-based narratives."""

from __future__ import annotations

import sys
from collections.abc import Callable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from escalade.functions.text import redact_pii, text_snippet, tidy_narrative, title_case

# Tasks receive the generator wrapper by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NO_FACTORS = "no specific risk factors identified"
TEMPLATES = {
    "default": 'Ticket {id}: {summary}. Text: "{snippet}". Explain in two sentences why it may escalate.',
    "technical": 'Indicators: {summary}. Interaction: "{snippet}". Give a short technical risk analysis.',
    "business": 'Customer ticket {id}: {summary}. Text: "{snippet}". Explain the business impact of escalation.',
}
INSUFFICIENT = "Insufficient data to generate explanation."
RULE_TYPICAL = "This ticket shows typical patterns with no strong escalation indicators."
RULE_RISK = "This ticket contains factors that may increase escalation risk: "
RULE_MONITOR = "Based on the available data, this ticket requires further monitoring for potential escalation."


def factor_phrase(f: Column) -> Column:
    """'Num Transfers (3) increases risk' for one factor struct."""
    name = title_case(F.replace(f["feature"], F.lit("_"), F.lit(" ")))
    value = F.when(f["feature_value"].isNotNull(), F.concat(F.lit(" ("), f["feature_value"], F.lit(")"))) \
        .otherwise(F.lit(""))
    direction = F.when(f["shap_value"] > 0, F.lit(" increases risk")).otherwise(F.lit(" decreases risk"))
    return F.concat(name, value, direction)


def factor_summary(factors: Column, n: int = 3) -> Column:
    """The first n factors worded and joined by '; ', or a placeholder for none."""
    first = F.slice(F.coalesce(factors, F.array()), 1, n)
    return F.when(F.size(first) == 0, F.lit(NO_FACTORS)).otherwise(F.array_join(F.transform(first, factor_phrase), "; "))


def rule_narrative(summary: Column) -> Column:
    """A fixed sentence chosen by what the summary says."""
    return (F.when(summary.contains("no specific risk factors"), F.lit(RULE_TYPICAL))
            .when(summary.contains("increases risk"), F.concat(F.lit(RULE_RISK), summary, F.lit(".")))
            .otherwise(F.lit(RULE_MONITOR)))


def ticket_texts(events: DataFrame, tickets: DataFrame | None = None, block: int = 1 << 20) -> DataFrame:
    """Each ticket's event descriptions (one per event, nulls skipped) in event order, masked.

    ``tickets`` limits the result to those tickets.  Texts are joined within
    blocks of event ids first, so a busy ticket's ordering is shared out.
    """
    ev = (events.select("event_id", "ticket_id", "event_description")
          .where(F.col("event_description").isNotNull() & F.col("ticket_id").isNotNull()))
    if tickets is not None:
        ev = ev.join(tickets.select("ticket_id").distinct(), "ticket_id", "left_semi")
    ev = ev.dropDuplicates(["event_id"]).withColumn("blk", F.floor(F.col("event_id") / block))

    def order(items):
        return F.array_join(F.transform(F.array_sort(items), lambda x: x["text"]), " ")

    pieces = ev.groupBy("ticket_id", "blk").agg(
        F.min("event_id").alias("event_id"),
        order(F.collect_list(F.struct("event_id", F.col("event_description").alias("text")))).alias("text"))
    joined = pieces.groupBy("ticket_id").agg(order(F.collect_list(F.struct("event_id", "text"))).alias("text"))
    return joined.select("ticket_id", redact_pii("text").alias("text"))


def build_prompts(summaries: DataFrame, texts: DataFrame, style: str = "default",
                  max_length: int = 100) -> DataFrame:
    """Fill the style's template with the id, factor summary and a snippet of the ticket text."""
    template = TEMPLATES.get(style, TEMPLATES["default"])
    used = style if style in TEMPLATES else "default"
    df = summaries.join(texts, "ticket_id", "left")
    snippet = text_snippet(F.col("text"), max_length)
    prompt = F.lit(template)
    prompt = F.replace(prompt, F.lit("{id}"), F.col("ticket_id").cast("string"))
    prompt = F.replace(prompt, F.lit("{summary}"), F.col("feature_summary"))
    prompt = F.replace(prompt, F.lit("{snippet}"), snippet)
    return df.select("ticket_id", F.lit(used).alias("style"), prompt.alias("prompt"))


def template_narrative(summary: Column) -> Column:
    """A deterministic stand-in for a language model: restates the indicators, as loosely as a model may answer."""
    return F.concat(F.lit("the text says this ticket may escalate because "), F.lower(summary), F.lit(". follow up   with the customer soon"))


def _answers(generator: Callable[[list[str]], list[str]], prompts: list[str]) -> list[str | None]:
    """One answer for each prompt, in order; None where the generator has none.

    A batch that fails or gives the wrong number of answers is asked again prompt by prompt.
    """
    try:
        found = list(generator(prompts))
    except Exception:
        found = []
    if len(found) == len(prompts):
        return [x if isinstance(x, str) else None for x in found]
    return [None] if len(prompts) == 1 else [x for p in prompts for x in _answers(generator, [p])]


def generate_narratives(prompts: DataFrame, summaries: DataFrame, generator: Callable[[list[str]], list[str]] | str | None = "template",
                        batch_size: int = 64) -> DataFrame:
    """One tidied narrative per ticket prompt: ``ticket_id, narrative, method``.

    ``generator`` is a function from prompts to texts, ``"template"`` for the
    built-in stand-in, or None for rules alone.  Distinct prompts are asked
    once, in Arrow batches.  A prompt without a usable answer takes the
    rule-based sentence.  A ticket without factors gets no explanation but is
    told so; its method is ``none``.
    """
    facts = summaries.select("ticket_id", F.col("feature_summary").alias("_summary"), rule_narrative(F.col("feature_summary")).alias("rule"))
    joined = prompts.join(facts, "ticket_id", "left")
    if callable(generator):
        def run(batches):
            for pdf in batches:
                texts = pdf["prompt"].tolist()
                found = [x for i in range(0, len(texts), batch_size) for x in _answers(generator, texts[i:i + batch_size])]
                yield pd.DataFrame({"prompt": texts, "generated": found})

        joined = joined.join(prompts.select("prompt").distinct().mapInPandas(run, "prompt string, generated string"), "prompt", "left")
    else:
        joined = joined.withColumn("generated", template_narrative(F.col("_summary")) if generator else F.lit(None).cast("string"))
    tidy = tidy_narrative(F.col("generated"))
    ok = F.col("generated").isNotNull() & (tidy != "")
    nothing = F.coalesce(F.col("_summary") == NO_FACTORS, F.lit(True))
    return joined.select("ticket_id", F.when(nothing, INSUFFICIENT).when(ok, tidy).otherwise(F.col("rule")).alias("narrative"),
                         F.when(nothing, "none").when(ok, "generated").otherwise("rule").alias("method"))
