"""Batch jobs over the queue of scoring requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from escalade.operators import requests as req
from escalade.operators.attribution import explain_by_named_model
from escalade.operators.encoding import MODEL_FEATURES
from escalade.operators.scoring import load_models
from escalade.plans.common import Tables, warehouse_for
from escalade.plans.frozen import FrozenContext


def _validated(spark, source):
    t = Tables(spark, source)
    models = load_models(t.score_models, t.tree_nodes)
    return req.validate_requests(t.scoring_requests, models.keys()), models


def validate_scoring_requests(spark: SparkSession, source: str) -> DataFrame:
    """Parsed id, resolved model and status of every distinct request."""
    return _validated(spark, source)[0].drop("v")


def align_request_features(spark: SparkSession, source: str) -> DataFrame:
    """The twelve model inputs of every valid request."""
    return req.align_features(_validated(spark, source)[0])


def score_requests_batch(spark: SparkSession, source: str, warehouse=None) -> DataFrame:
    """Score every distinct request with its model; write scored and rejected rows to ``scored_requests``."""
    validated, models = _validated(spark, source)
    out = req.score_requests(validated, models).drop("received_at")
    return warehouse_for(spark, warehouse).replace("scored_requests", out, sort_by="request_id")


def explain_requests(spark: SparkSession, source: str, factors: int = 3) -> DataFrame:
    """What moved the score of each valid request most: the features it sent, under the model it named.

    Works for tickets that are not stored, and for requests whose features differ from the stored ticket's.
    """
    validated, models = _validated(spark, source)
    rows = req.align_features(validated, keep=("request_id", "model_name"))
    means = FrozenContext(spark, source).train_rows().agg(*[F.avg(f).alias(f) for f in MODEL_FEATURES]).first().asDict()
    return explain_by_named_model(rows, models, means, factors)
