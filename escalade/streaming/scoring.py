"""Score scoring requests as they arrive, with the stored explanation factors of their ticket."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from escalade.operators import requests as req
from escalade.operators.scoring import FrozenModel
from escalade.sources.schemas import FACTORS, SCORING_REQUESTS
from escalade.streaming.events import read_stream



def _no_factors():
    return F.array().cast(FACTORS)


def score_stream(requests: DataFrame, models: dict[str, FrozenModel], factors: DataFrame) -> DataFrame:
    """Scores of arriving requests, each once, with up to three stored factors of the ticket.

    Requests are scored alone, so out-of-order arrival needs no waiting;
    redelivered ``request_id`` values are dropped through checkpointed state.
    ``factors`` is a static table (``ticket_id, top_features``) joined to the
    stream.
    """
    validated = req.validate_requests(requests, models.keys())
    scored = req.score_requests(validated, models)
    joined = scored.join(factors.select("ticket_id", F.col("top_features").alias("f")), "ticket_id", "left")
    return joined.select("request_id", "ticket_id", "model_used", "risk_score", "error", "received_at",
                         F.when(F.col("error").isNull(), F.coalesce(F.slice("f", 1, 3), _no_factors()))
                         .otherwise(_no_factors()).alias("top_features"))


def score_requests_stream(spark: SparkSession, source: str, models: dict[str, FrozenModel], factors: DataFrame,
                          target: str, checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Run the scoring stream over everything available and return the output table."""
    stream = score_stream(read_stream(spark, source, "scoring_requests", SCORING_REQUESTS, max_files),
                          models, factors)
    q = (stream.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint)
         .outputMode("append").trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.schema(stream.schema).parquet(target)
