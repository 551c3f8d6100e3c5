"""The operators over a folder of Parquet tables, each returning a digest that is easy to check.

Every function takes the session and the folder with ``documents.parquet`` or
``embeddings.parquet`` and works on the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from escalade.llm.backoff_scores import backoff_scores
from escalade.llm.block_naming import exact_duplicates
from escalade.llm.curve_search import nearest_neighbours
from escalade.llm.language_filters import identify, learn_filters
from escalade.llm.line_chunks import remove_repeated_chunks
from escalade.llm.mixing import mix_sources
from escalade.llm.near_duplicates import near_duplicates
from escalade.llm.packing import pack_documents
from escalade.llm.personal_data import KINDS, find_personal_data
from escalade.llm.secret_scan import KNOWN, find_secrets
from escalade.llm.token_alignment import align_tokenizers
from escalade.llm.token_files import read_token_files, write_token_files
from escalade.session import run_folder


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def byte_bpe(folder: str | None = None) -> str:
    """Path of the byte-level vocabulary in the tokenizer folder, by default ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def piece_bpe(folder: str | None = None) -> str:
    """Path of the sentencepiece model in the tokenizer folder, by default ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _places(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["stop"].cast("string"))), ",")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with nearly the same five-word shingles, and the one of each group that stays."""
    return near_duplicates(_documents(spark, folder)).select("doc_id", "n_shingles", "component_id", "kept")


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of each document: counts of the known kinds, a digest of their places, and all places."""
    found = find_secrets(_documents(spark, folder))
    known = F.filter("secrets", lambda x: x["rank"] < len(KNOWN))
    counts = [F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind, *_ in KNOWN]
    return found.select("doc_id", *counts, F.sha2(_places(known), 256).alias("base_sha256"), _places(F.col("secrets")).alias("spans"))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal text, and the one of each group that stays."""
    return exact_duplicates(_documents(spark, folder))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document; a quarter of the documents is held out from learning."""
    docs = _documents(spark, folder)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    filters = learn_filters(docs.where(~held_out))
    return identify(docs, filters).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return mix_sources(_documents(spark, folder)).select("doc_id", "size", "source_size", "target", "taken")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other embeddings of every fiftieth one."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", F.col("embedding").alias("vector"))
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed token sequences."""
    return pack_documents(_documents(spark, folder), byte_bpe()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of each document under the n-gram counts of all others."""
    return backoff_scores(_documents(spark, folder)).select("doc_id", "n_words", "log_score", "mean_log_score")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of all documents, written to files and read back."""
    files = write_token_files(_documents(spark, folder), run_folder(spark, "tokens"), byte_bpe())
    return read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the multi-line passages that an earlier document holds."""
    return remove_repeated_chunks(_documents(spark, folder)).select("doc_id", "text", "removed_lines")


def personal_data_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of each document: counts of the plain kinds, a digest of their places, and all places."""
    found = find_personal_data(_documents(spark, folder))
    plain = KINDS[:4]
    counts = [F.size(F.filter("items", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in plain]
    known = F.filter("items", lambda x: x["kind"].isin(*plain))
    return found.select("doc_id", *counts, F.sha2(_places(known), 256).alias("base_sha256"), _places(F.col("items")).alias("spans"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies match in each document, and how common its links are in all documents."""
    return align_tokenizers(_documents(spark, folder), byte_bpe(), piece_bpe()).documents
