"""Declared schemas of the raw exports and of the tables the jobs produce."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _s(*fields) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


# Raw exports, before cleaning.  Times and experience are text because the
# exports hold junk in them.
AGENTS = _s(("agent_id", LongType()), ("name", StringType()), ("department", StringType()),
            ("experience_years", StringType()))
CUSTOMERS = _s(("customer_id", LongType()), ("name", StringType()), ("email", StringType()),
               ("region", StringType()))
TICKETS = _s(("ticket_id", LongType()), ("customer_id", LongType()), ("agent_id", LongType()),
             ("subject", StringType()), ("status", StringType()), ("priority", StringType()),
             ("created_at", StringType()))
TICKET_EVENTS = _s(("event_id", LongType()), ("ticket_id", LongType()), ("event_type", StringType()),
                   ("event_description", StringType()), ("event_time", StringType()))
SCORING_REQUESTS = _s(("request_id", LongType()), ("received_at", TimestampNTZType()), ("body", StringType()))
LEXICON = _s(("word", StringType()), ("polarity", DoubleType()), ("intensity", DoubleType()),
             ("is_negation", BooleanType()))
SCORE_MODELS = _s(("model_name", StringType()), ("model_kind", StringType()), ("term", StringType()),
                  ("weight", DoubleType()))
TREE_NODES = _s(("model_name", StringType()), ("tree_id", IntegerType()), ("node_id", IntegerType()),
                ("feature", StringType()), ("threshold", DoubleType()), ("left_child", IntegerType()),
                ("right_child", IntegerType()), ("leaf_value", DoubleType()), ("cover", DoubleType()))

RAW = {
    "agents": AGENTS,
    "customers": CUSTOMERS,
    "tickets": TICKETS,
    "ticket_events": TICKET_EVENTS,
    "scoring_requests": SCORING_REQUESTS,
    "lexicon": LEXICON,
    "score_models": SCORE_MODELS,
    "tree_nodes": TREE_NODES,
}

# Produced tables.
FEATURES_CORE = _s(("ticket_id", LongType()), ("ticket_age_hrs", DoubleType()), ("num_transfers", LongType()),
                   ("num_msgs_first_2h", LongType()), ("avg_response_time_secs", DoubleType()),
                   ("region", StringType()), ("experience_years", IntegerType()))
TRAINING_SET = StructType(FEATURES_CORE.fields + [StructField("sentiment", DoubleType(), True),
                                                  StructField("escalated_flag", IntegerType(), True)])
FACTOR = _s(("feature", StringType()), ("shap_value", DoubleType()), ("contribution", StringType()),
            ("feature_value", StringType()), ("original_feature", StringType()))
FACTORS = ArrayType(FACTOR)
TICKET_FACTORS = _s(("ticket_id", LongType()), ("top_features", FACTORS), ("prediction_strength", DoubleType()))
EMBEDDING = ArrayType(FloatType())
