"""From raw documents to packed token sequences.

The stages run in order, each on all that the one before kept, and each result
is stored before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from escalade.llm.language_filters import UNKNOWN, identify, learn_filters
from escalade.llm.line_chunks import remove_repeated_chunks
from escalade.llm.mixing import mixed_documents
from escalade.llm.near_duplicates import MinHash, near_duplicates
from escalade.llm.packing import pack_documents
from escalade.llm.queries import byte_bpe
from escalade.llm.rows import keyed, quoted, same_row, unpacked
from escalade.llm.stored import stored

#: Texts below this score are in none of the learned languages; a half-and-half text of two of them scores 0.3.
LEAST_SCORE = 0.1

#: Labelled documents from which a low score means "no language" and not "too little learned".
ENOUGH_LABELS = 200

#: What a text with words holds somewhere.
WORD = r"[^\x20\x09-\x0D]"

#: Near duplicates share four fifths of their shingles; with 36 bands such a pair is missed less than once in a million.
ALIKE = MinHash(percent=80, bands=36)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters (also null and empty ones) and those in no language that the labels teach.

    Few labels teach few words, and good documents then score low.  So only
    with ``ENOUGH_LABELS`` labelled documents is a low score a reason to drop
    one.  Repeated rows are judged alike.
    """
    if docs.where("lang is not null and text is not null").limit(ENOUGH_LABELS).count() < ENOUGH_LABELS:
        return docs.where(quoted("text").rlike(r"\p{L}"))
    found = identify(docs, learn_filters(docs))
    found = found.where((F.col("lang_pred") == UNKNOWN) | (F.col("score") < LEAST_SCORE)).select("doc_id", "text_key").distinct()
    rows = keyed(docs)
    return rows.join(found, same_row(rows, found), "left_anti").select(*unpacked(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages that an earlier document holds, and documents that consist of nothing else.

    Null and empty texts stay as they are.  Further columns keep their values, whatever their names.
    """
    # The row travels inside one column, so that no name of its own can clash.
    others = F.struct(*[quoted(c) for c in docs.columns if c != "text"]).alias("row")
    left = remove_repeated_chunks(docs.select("doc_id", "text", others))
    left = left.where((F.col("removed_lines") == 0) | F.col("text").rlike(WORD))
    return left.select(*unpacked(docs, text=F.col("text")))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep exactly one row of each group of near duplicates, and all rows without words.

    It is one with the smallest doc_id; rows without a doc_id give way to any that has one.
    """
    places = near_duplicates(docs, ALIKE).where("group_key is not null").groupBy("group_key", "doc_id", "text_key").agg(F.count("*").alias("times"))
    least = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key", "times"))
    kept = stored(places.groupBy("group_key").agg(least.alias("least")).select("least.*"), "kept")
    has_words = F.coalesce(F.col("text").rlike(WORD), F.lit(False))
    rows = keyed(docs.where(has_words))
    rows = rows.join(kept, same_row(rows, kept), "left_semi")
    if not kept.where("times > 1").isEmpty():
        rows = rows.dropDuplicates(["doc_id", "text_key"])
    return rows.select(*unpacked(docs)).union(docs.where(~has_words))


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat, keep or leave out documents so that the sources reach their weights.

    Texts without words, null ones included, have nothing to add and go; a null source is a source of its own.
    """
    return mixed_documents(docs)


def pack_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the mix and pack it into training sequences; each row is packed as a document of its own."""
    return pack_documents(docs, byte_bpe())


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("source mix", mix_by_source),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder`` and return the pieces of the packed sequences.

    Documents without letters, such as null and empty texts, go at the first
    stage and repeated rows at the third.  An empty table gives an empty result.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
