"""Jobs over the frozen models: scores, evaluation, attributions and explanations."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from escalade.functions.times import parse_text_time
from escalade.operators import attribution, evaluation
from escalade.operators.encoding import DERIVED, MODEL_FEATURES, fixed_encoding
from escalade.operators.scoring import load_models, score_all
from escalade.plans.common import Tables, warehouse_for
from escalade.plans.store import split_training_set

SCORING_MODEL = "xgboost"


def ticket_facts(tickets: DataFrame) -> DataFrame:
    """What worklists show of a ticket beside its score."""
    return tickets.select("ticket_id", "status", "priority", "agent_id", parse_text_time("created_at").alias("created_at"))


class FrozenContext:
    """Training set, its split, fixed encoding and the frozen models of one source folder."""

    def __init__(self, spark: SparkSession, source: str):
        self.spark, self.source = spark, source
        self.tables = Tables(spark, source)

    @cached_property
    def store(self) -> DataFrame:
        return split_training_set(self.spark, self.source)

    @cached_property
    def encoded(self) -> DataFrame:
        return fixed_encoding(self.store).join(self.store.select("ticket_id", "split", "escalated_flag"),
                                               "ticket_id").checkpoint()

    @cached_property
    def models(self):
        return load_models(self.tables.score_models, self.tables.tree_nodes)

    def test_rows(self) -> DataFrame:
        return self.encoded.where(F.col("split") == "test")

    def train_rows(self) -> DataFrame:
        return self.encoded.where(F.col("split") == "train")

    @cached_property
    def scores(self) -> DataFrame:
        return score_all(self.encoded, self.models)

    def test_scores(self) -> DataFrame:
        return score_all(self.test_rows(), self.models).join(
            self.test_rows().select("ticket_id", "escalated_flag"), "ticket_id")

    def raw_values(self) -> DataFrame:
        """Training-set values with the derived inputs, for wording factors."""
        return self.store.join(self.encoded.select("ticket_id", *DERIVED), "ticket_id")

    def tree_attributions(self) -> DataFrame:
        trees = {n: m for n, m in self.models.items() if m.trees}
        return attribution.tree_attributions(self.test_rows(), trees)

    def linear_attributions(self) -> DataFrame:
        lin = [m for m in self.models.values() if m.kind == "linear"]
        parts = [attribution.linear_attributions(self.test_rows(), self.train_rows(), m) for m in lin]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def top_factors(self, model_name: str = SCORING_MODEL) -> DataFrame:
        attr = attribution.tree_attributions(self.test_rows(), {model_name: self.models[model_name]})
        return attribution.top_factors(attr, self.raw_values()).withColumn("model_name", F.lit(model_name)) \
            .select("ticket_id", "model_name", "top_features", "prediction_strength")

    def scored_tickets(self, model_name: str = SCORING_MODEL) -> DataFrame:
        """Scores of one model with the raw ticket facts (status, priority, creation, agent)."""
        return self.encoded.select("ticket_id", self.models[model_name].score().alias("risk_score")) \
            .join(ticket_facts(self.tables.tickets), "ticket_id", "left")


def score_feature_store(spark: SparkSession, source: str) -> DataFrame:
    """Probability of escalation of every training-set row under each frozen model."""
    return FrozenContext(spark, source).scores


def confusion_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Test rows by actual and predicted class per frozen model."""
    return evaluation.confusion_matrix(FrozenContext(spark, source).test_scores())


def classification_report(spark: SparkSession, source: str) -> DataFrame:
    """Per-class precision, recall, F1 and support per frozen model on the test rows."""
    return evaluation.classification_report(evaluation.confusion_matrix(FrozenContext(spark, source).test_scores()))


def roc_auc(spark: SparkSession, source: str) -> DataFrame:
    """Exact ROC AUC per frozen model on the test rows."""
    return evaluation.roc_auc(FrozenContext(spark, source).test_scores())


def tree_attributions(spark: SparkSession, source: str) -> DataFrame:
    """Exact path-dependent Shapley values of the tree ensembles for each test ticket."""
    return FrozenContext(spark, source).tree_attributions()


def linear_attributions(spark: SparkSession, source: str) -> DataFrame:
    """Linear-model attributions against the training-row mean for each test ticket."""
    return FrozenContext(spark, source).linear_attributions()


def agnostic_attributions(spark: SparkSession, source: str, model_name: str = "random_forest",
                          background_size: int = 3) -> DataFrame:
    """Exact model-agnostic Shapley values against the first training rows by ticket id."""
    ctx = FrozenContext(spark, source)
    bg = [r.asDict() for r in ctx.train_rows().orderBy("ticket_id").limit(background_size).collect()]
    return attribution.agnostic_attributions(ctx.test_rows(), bg, ctx.models[model_name])


def fallback_importance(spark: SparkSession, source: str) -> DataFrame:
    """Each model's global importance repeated for every test ticket, with its method."""
    ctx = FrozenContext(spark, source)
    return attribution.fallback_importance(ctx.test_rows().select("ticket_id"), ctx.models)


def all_attributions(ctx: FrozenContext) -> DataFrame:
    return ctx.tree_attributions().unionByName(ctx.linear_attributions())


def global_importance(spark: SparkSession, source: str) -> DataFrame:
    """Mean magnitude, mean and spread of attributions per model and feature, ranked."""
    return attribution.global_importance(all_attributions(FrozenContext(spark, source)))


def top_global_factors(spark: SparkSession, source: str, k: int = 10) -> DataFrame:
    """The k most important features of each model with their direction."""
    return attribution.top_global_factors(global_importance(spark, source), k)


def top_factors(spark: SparkSession, source: str, model_name: str = SCORING_MODEL) -> DataFrame:
    """Three strongest attributed factors per test ticket with total strength."""
    return FrozenContext(spark, source).top_factors(model_name)


def attach_explanations(spark: SparkSession, source: str) -> DataFrame:
    """Every scored ticket with its first three stored factors (empty when none)."""
    ctx = FrozenContext(spark, source)
    scored = ctx.encoded.select("ticket_id", ctx.models[SCORING_MODEL].score().alias("risk_score"))
    return attribution.attach_explanations(scored, ctx.top_factors())


def export_explanations(spark: SparkSession, source: str, warehouse=None,
                        generated_at: dt.datetime = dt.datetime(2025, 1, 1)) -> DataFrame:
    """Write per-ticket factors as JSON lines and as one wrapped document; read the wrapped one back.

    The wrapped document carries ``generated_at`` and ``total_tickets``; the
    global importance table is written as CSV with a header.
    """
    from escalade.sources.sinks import read_wrapped_json, write_json_lines, write_wrapped_json
    from escalade.sources.schemas import TICKET_FACTORS

    ctx = FrozenContext(spark, source)
    wh = warehouse_for(spark, warehouse)
    factors = ctx.top_factors().select("ticket_id", "top_features", "prediction_strength").checkpoint()
    write_json_lines(factors, wh.path("explanations/ticket_top_features_jsonl"))
    write_wrapped_json(factors, wh.path("explanations/ticket_top_features.json"), generated_at)
    attribution.global_importance(all_attributions(ctx)).write.mode("overwrite").option("header", True) \
        .csv(wh.path("explanations/global_feature_importance_csv"))
    return read_wrapped_json(spark, wh.path("explanations/ticket_top_features.json"), TICKET_FACTORS)
