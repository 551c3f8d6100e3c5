"""The training set and the model inputs derived from it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from escalade.operators import encoding, quality
from escalade.operators.features import DEFAULT_AS_OF, escalation_label, features_core
from escalade.operators.store import export_dataset, feature_store
from escalade.operators.text import ticket_sentiment
from escalade.plans.common import Tables, warehouse_for

DEFAULT_GENERATED_AT = dt.datetime(2025, 1, 1)


def training_set(spark: SparkSession, source: str, as_of: dt.datetime = DEFAULT_AS_OF,
                 check: bool = True) -> DataFrame:
    """Checked training set of the raw tables, checkpointed so later steps read it once."""
    t = Tables(spark, source)
    core = features_core(t.tickets, t.ticket_events, t.customers, t.agents, as_of=as_of).checkpoint()
    sent = ticket_sentiment(t.ticket_events, t.lexicon).checkpoint()
    return feature_store(core, sent, escalation_label(t.tickets), check=check).checkpoint()


def split_training_set(spark: SparkSession, source: str, test_size: float = 0.2,
                       rows: DataFrame | None = None) -> DataFrame:
    """Training set (``rows`` if it is stored already) with its ``split`` column, checkpointed."""
    rows = training_set(spark, source) if rows is None else rows
    return encoding.ordered_split(rows, test_size=test_size).checkpoint()


def build_feature_store(spark: SparkSession, source: str, warehouse=None,
                        generated_at: dt.datetime = DEFAULT_GENERATED_AT,
                        as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Assemble, check and publish the training set.

    Replaces table ``features_store``, exports it as CSV with a header and
    as Snappy Parquet, and writes the dataset report as JSON.
    """
    wh = warehouse_for(spark, warehouse)
    store = wh.replace("features_store", training_set(spark, source, as_of), sort_by="ticket_id")
    export_dataset(store, wh.path("exports/training_dataset_csv"), "csv")
    export_dataset(store, wh.path("exports/training_dataset_parquet"), "parquet")
    quality.dataset_report(store, generated_at).coalesce(1).write.mode("overwrite").json(
        wh.path("exports/dataset_report_json"))
    return store


def label_distribution(spark: SparkSession, source: str) -> DataFrame:
    """Class shares overall and per split, flagging single-class splits."""
    return quality.label_distribution(split_training_set(spark, source))


def dataset_report(spark: SparkSession, source: str, generated_at: dt.datetime = DEFAULT_GENERATED_AT) -> DataFrame:
    """One summary record of the training set."""
    return quality.dataset_report(training_set(spark, source), generated_at)


def narrow_feature_types(spark: SparkSession, source: str) -> DataFrame:
    """The narrowest type of each numeric training-set column."""
    return quality.narrow_types(training_set(spark, source))


def ordered_split(spark: SparkSession, source: str, test_size: float = 0.2) -> DataFrame:
    """Training or test label per training-set row, by ticket id order."""
    return split_training_set(spark, source, test_size).select("ticket_id", "split")


def fixed_encoding(spark: SparkSession, source: str) -> DataFrame:
    """The twelve unfitted numeric model inputs per training-set row."""
    return encoding.fixed_encoding(training_set(spark, source))


def _fitted(spark, source, approximate=False, split=None):
    df = encoding.with_derived(split_training_set(spark, source) if split is None else split)
    train = df.where(F.col("split") == "train")
    return df, encoding.scaling_stats(train, approximate=approximate), train


def impute_and_scale(spark: SparkSession, source: str) -> DataFrame:
    """The eight numeric features filled with training medians and standardised."""
    df, stats, _ = _fitted(spark, source)
    return encoding.impute_and_scale(df, stats)


def approx_impute_and_scale(spark: SparkSession, source: str) -> DataFrame:
    """Fill value, centre and scale per feature with approximate medians."""
    _, stats, _ = _fitted(spark, source, approximate=True)
    return spark.createDataFrame(stats, "feature string, fill_value double, center double, scale double")


def one_hot_regions(spark: SparkSession, source: str) -> DataFrame:
    """Region indicators over the categories seen in training rows."""
    df = split_training_set(spark, source)
    cats = encoding.region_categories(df.where(F.col("split") == "train"))
    return encoding.one_hot(df, cats)


def model_inputs(spark: SparkSession, source: str,
                 split: DataFrame | None = None) -> tuple[DataFrame, encoding.Encoding, DataFrame]:
    """Feature matrix (checkpointed), the fitted encoding, and the values before encoding.

    ``split`` is the training set with its ``split`` column where it is stored already.
    """
    df, stats, train = _fitted(spark, source, split=split)
    fitted = encoding.Encoding(stats, encoding.region_categories(train))
    return fitted.apply(df, "ticket_id", "split", "escalated_flag").checkpoint(), fitted, df


def feature_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Each row's model input vector with label and split."""
    return model_inputs(spark, source)[0]


def class_weights(spark: SparkSession, source: str) -> DataFrame:
    """Balanced class weights of the training rows."""
    df = split_training_set(spark, source)
    return encoding.class_weights(df.where(F.col("split") == "train"))
