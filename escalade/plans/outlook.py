"""Jobs that look at risk over time: when it shows, whether models still fit, where to set the alarm."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from escalade.operators import running
from escalade.operators.encoding import MODEL_FEATURES, fixed_encoding
from escalade.operators.features import DEFAULT_AS_OF
from escalade.operators.scoring import load_models
from escalade.operators.timeline import AGES, features_at_ages
from escalade.plans.common import Tables
from escalade.plans.frozen import SCORING_MODEL, FrozenContext
from escalade.plans.requests import align_request_features
from escalade.plans.store import fixed_encoding as training_inputs


def risk_timeline(spark: SparkSession, source: str, ages: Sequence[int] = AGES, as_of: dt.datetime = DEFAULT_AS_OF,
                  threshold: float = 0.5) -> DataFrame:
    """Score each ticket at set ages in hours, from what had happened by then."""
    t = Tables(spark, source)
    rows = features_at_ages(t.tickets, t.ticket_events, t.customers, t.agents, t.lexicon, ages, as_of)
    model = load_models(t.score_models, t.tree_nodes)[SCORING_MODEL]
    scored = fixed_encoding(rows, ("ticket_id", "age_hrs")).select("ticket_id", "age_hrs", model.score().alias("risk_score"))
    return scored.withColumn("at_risk", F.coalesce(F.col("risk_score") >= threshold, F.lit(False)))


def request_drift(spark: SparkSession, source: str) -> DataFrame:
    """How far the inputs of incoming requests have moved from those of the training set, per model input."""
    drift = running.greatest_distance(training_inputs(spark, source), align_request_features(spark, source), MODEL_FEATURES)
    return drift.withColumnsRenamed({"left_mean": "training_mean", "right_mean": "request_mean"})


def choose_risk_threshold(spark: SparkSession, source: str, min_precision: float = 0.7, min_recall: float = 0.6) -> DataFrame:
    """The threshold at which each frozen model is precise enough and catches most escalations of the test rows."""
    ctx = FrozenContext(spark, source)
    found = running.best_thresholds(ctx.test_scores(), min_precision, min_recall)
    names = ctx.tables.score_models.select("model_name").distinct()  # also models without any test row
    return names.join(found, "model_name", "left").withColumn("meets_goals", F.coalesce("meets_goals", F.lit(False)))
