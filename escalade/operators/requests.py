"""Scoring requests: parse and validate raw bodies, align features, score with the named model.

Bodies are parsed once with ``try_parse_json`` into a VARIANT, whose value
types tell an integer id from a fraction or a quoted number, and an object
from anything else, without a Python parser.  The same functions serve a
batch table and a stream.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from escalade.functions.text import strip_text
from escalade.operators.cleaning import read_decimal
from escalade.operators.encoding import MODEL_FEATURES, RAW_NUMERIC, REGIONS
from escalade.operators.features import derived_features
from escalade.operators.scoring import FrozenModel, score_named

DEFAULT_MODEL = "xgboost"
INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def _type(v: Column) -> Column:
    return F.schema_of_variant(v)


def _field(v: Column, path: str) -> Column:
    return F.variant_get(v, path, "variant")


def parse_requests(requests: DataFrame) -> DataFrame:
    """Add ``v``, the body parsed as a VARIANT (null when it is not JSON)."""
    return requests.withColumn("v", F.try_parse_json("body"))


def _ticket_id(v: Column) -> tuple[Column, Column]:
    """(parsed id, whether it is usable): integers, integral decimals, or integer text."""
    tid = _field(v, "$.ticket_id")
    t = _type(tid)
    as_text = strip_text(F.try_variant_get(v, "$.ticket_id", "string"))
    value = (F.when(t.isin(*INTEGER_TYPES) | t.rlike(r"^DECIMAL\(\d+,0\)$"), F.try_variant_get(v, "$.ticket_id", "bigint"))
             .when(t == "STRING", F.when(as_text.rlike(r"^[+-]?\d+$"), as_text.try_cast("bigint"))))
    return value, value.isNotNull()


def validate_requests(requests: DataFrame, model_names: Iterable[str], default_model: str = DEFAULT_MODEL) -> DataFrame:
    """One row per ``request_id``: parsed ticket id, resolved model and status.

    Status is ``malformed`` when the body is not a JSON object, the id is
    unusable, ``features`` is not an object, or ``model_name`` is neither a
    string nor null; ``unknown_model`` when the lower-cased name is not a
    known model; else ``ok``.  A null or absent name means the default.
    """
    parsed = parse_requests(requests.dropDuplicates(["request_id"]))
    v = F.col("v")
    tid, tid_ok = _ticket_id(v)
    is_obj = F.coalesce(_type(v).startswith("OBJECT"), F.lit(False))
    feats_ok = F.coalesce(_type(_field(v, "$.features")).startswith("OBJECT"), F.lit(False))
    mtype = _type(_field(v, "$.model_name"))
    name_ok = mtype.isNull() | mtype.isin("VOID", "STRING")
    name = F.when(mtype == "STRING", F.lower(F.try_variant_get(v, "$.model_name", "string"))) \
        .otherwise(F.lit(default_model))
    malformed = ~(is_obj & F.coalesce(tid_ok, F.lit(False)) & feats_ok & F.coalesce(name_ok, F.lit(False)))
    known = name.isin(list(model_names))
    status = F.when(malformed, "malformed").when(known, "ok").otherwise("unknown_model")
    return parsed.select("request_id", "received_at", "v", F.when(is_obj, tid).alias("ticket_id"),
                         F.when(~malformed, name).alias("model_name"), status.alias("status"))


def _number(v: Column, name: str) -> Column:
    """A feature as a number: JSON numbers, or text reading as a decimal; otherwise 0."""
    f = _field(v, f"$.features.{name}")
    t = _type(f)
    numeric = t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")
    value = (F.when(numeric, F.try_variant_get(v, f"$.features.{name}", "double"))
             .when(t == "STRING", read_decimal(F.try_variant_get(v, f"$.features.{name}", "string"))))
    return F.coalesce(value, F.lit(0.0))


def _with_inputs(validated: DataFrame) -> DataFrame:
    """Add the twelve model inputs of each request, numeric features coerced and derived ones recomputed."""
    v = F.col("v")
    region = F.when(_type(_field(v, "$.features.region")) == "STRING",
                    F.try_variant_get(v, "$.features.region", "string"))
    return derived_features(validated.select(
        "*", *[_number(v, c).alias(c) for c in RAW_NUMERIC],
        *[F.coalesce(region == r, F.lit(False)).cast("double").alias(f"region_{r}") for r in REGIONS]))


def align_features(validated: DataFrame, keep: Iterable[str] = ("request_id", "ticket_id")) -> DataFrame:
    """The columns ``keep`` and the twelve model inputs of each ``ok`` request."""
    return _with_inputs(validated.where(F.col("status") == "ok")).select(*keep, *MODEL_FEATURES)


def score_requests(validated: DataFrame, models: dict[str, FrozenModel]) -> DataFrame:
    """Score of each ``ok`` request under its model; other requests carry their error.  Serves tables and streams."""
    rows = _with_inputs(validated)
    ok = F.col("status") == "ok"
    return rows.select("request_id", "ticket_id", "received_at",
                       F.when(ok, F.col("model_name")).alias("model_used"),
                       F.when(ok, score_named(rows, models)).alias("risk_score"),
                       F.when(~ok, F.col("status")).alias("error"))
