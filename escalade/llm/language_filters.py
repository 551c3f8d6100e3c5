"""Language identification with bit-sliced Bloom filters.

One table holds the filters of all languages: each slot has one bit for every
language, so a look-up returns all languages that know an n-gram at once.  A
text's n-grams are looked up and counted by language; the counts are corrected
for the share of n-grams that a filter of that density knows by accident.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from escalade.llm.hashing import constants, mix64, text_parts

UNKNOWN = "und"


@dataclass(frozen=True)
class FilterPlan:
    """How filters are learned.

    ``documents`` bounds the labelled documents of a language from which its
    n-grams are taken (about; they are chosen by hash).  An n-gram belongs to a
    language where it is at least ``share`` times as frequent as in the
    language that uses it most, and has been seen ``least`` times.
    """

    size: int = 5
    documents: int = 3000
    least: int = 3
    share: float = 0.25
    slots: int = 1 << 20
    probes: int = 2


class LanguageFilters:
    """The learned table: one row of bytes per slot, eight languages to a byte."""

    def __init__(self, languages: list[str], table: np.ndarray, plan: FilterPlan):
        self.languages, self.table, self.plan = languages, table, plan
        bits = np.unpackbits(table, axis=1, bitorder="little")[:, :len(languages)]
        self.accident = bits.mean(axis=0) ** plan.probes if len(languages) else np.zeros(0)

    def counts(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each text its number of n-grams, and by language the corrected number that the filter knows."""
        texts = len(bounds) - 1
        grams, text = _ngrams(data, bounds, self.plan.size)
        total = np.bincount(text, minlength=texts)
        slots = _slots(grams, self.plan)
        hits = np.zeros((texts, 8 * self.table.shape[1]))
        for byte in range(self.table.shape[1]):
            known = self.table[slots[0], byte]
            for more in slots[1:]:
                known &= self.table[more, byte]
            seen = np.bincount(text * 256 + known, minlength=256 * texts).reshape(texts, 256)
            hits[:, 8 * byte:8 * byte + 8] = seen @ _BITS
        expected = total[:, None] * self.accident
        return total, np.maximum(hits[:, :len(self.languages)] - expected, 0) / (1 - self.accident + 1e-9)


_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def _ngrams(data: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """All runs of ``size`` bytes within a text as integers, and the text of each."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    n = len(data) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    grams = data[:n].astype(np.uint64)
    for j in range(1, size):
        grams <<= np.uint64(8)
        grams |= data[j:n + j]
    inside = text[:n] == text[size - 1:]
    return grams[inside], text[:n][inside]


def _slots(grams: np.ndarray, plan: FilterPlan) -> list[np.ndarray]:
    return [mix64(grams * k) % np.uint64(plan.slots) for k in constants(21, plan.probes)]


def _folded() -> Column:
    """Lower-case text with one space for each run of characters that are no letters."""
    return F.regexp_replace(F.lower("text"), r"[^\p{L}]+", " ")


def learn_filters(labelled: DataFrame, plan: FilterPlan = FilterPlan()) -> LanguageFilters:
    """Learn the languages of ``labelled(doc_id, text, lang)``.

    Rows without text, doc_id or lang teach nothing.  What reaches the driver
    is one row per language and the filled slots of the table.
    """
    spark = labelled.sparkSession
    rows = labelled.select("doc_id", "text", "lang").where("doc_id is not null and text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageFilters([], np.zeros((plan.slots, 1), np.uint8), plan)
    share = spark.createDataFrame([(x, i, min(1.0, plan.documents / sizes[x])) for i, x in enumerate(languages)], "lang string, language int, part double")
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.col("part") * 1_000_000
    sample = rows.join(F.broadcast(share), "lang").where(chosen).select("language", _folded().alias("text"))

    def count(batches):
        for batch in batches:
            language = batch.column(0).to_numpy()
            for row, end, data, bounds in text_parts(batch.column(1)):
                grams, text = _ngrams(data, bounds, plan.size)
                for own in np.unique(language[row:end]):
                    found, n = np.unique(grams[language[row:end][text] == own], return_counts=True)
                    yield pa.RecordBatch.from_pydict({"language": np.full(len(n), own), "gram": found.view(np.int64), "n": n})

    counted = sample.mapInArrow(count, "language int, gram long, n long").groupBy("language", "gram").agg(F.sum("n").alias("n"))
    totals = counted.groupBy("language").agg(F.sum("n").alias("total"))
    rate = F.col("n") / F.col("total")
    typical = counted.join(F.broadcast(totals), "language").withColumn("rate", rate).withColumn(
        "most", F.max("rate").over(Window.partitionBy("gram"))).where((F.col("n") >= plan.least) & (F.col("rate") >= plan.share * F.col("most")))

    def fill(batches):
        for batch in batches:
            language = batch.column(0).to_numpy()
            for slot in _slots(batch.column(1).to_numpy().astype(np.uint64), plan):
                yield pa.RecordBatch.from_pydict({"slot": slot.astype(np.int64), "byte": language // 8, "bits": np.left_shift(1, language % 8).astype(np.int32)})

    filled = typical.select("language", "gram").mapInArrow(fill, "slot long, byte int, bits int").groupBy("slot", "byte").agg(F.bit_or("bits").alias("bits"))
    table = np.zeros((plan.slots, -(-len(languages) // 8)), np.uint8)
    known = filled.toPandas()
    table[known["slot"], known["byte"]] = known["bits"]
    return LanguageFilters(languages, table, plan)


def identify(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """``doc_id, text_key, lang_pred, score`` for each row, from the whole text alone.

    ``lang_pred`` is the language whose filter knows most n-grams, the first
    by name on a tie, and ``und`` for texts that are null or have no letter.
    ``score`` is that language's share of what all filters know, times the
    share of the text's n-grams that it knows: near 1 for plain text in one
    language, near 0 for text in none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)  # its size is fixed by the plan
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"),
                       F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters"), F.concat(F.lit(" "), _folded(), F.lit("    ")).alias("text"))

    def run(batches):
        filters = shared.value
        names = np.array([*filters.languages, UNKNOWN], object)
        for batch in batches:
            letters = batch.column(2).to_numpy(zero_copy_only=False)
            best, score = np.full(len(letters), len(filters.languages)), np.zeros(len(letters))
            for row, end, data, bounds in text_parts(batch.column(3), 1 << 18):
                total, known = filters.counts(data, bounds)
                if len(filters.languages):
                    best[row:end] = known.argmax(axis=1)
                    top = known.max(axis=1)
                    score[row:end] = np.minimum(1, top / np.maximum(known.sum(axis=1), 1e-9) * np.sqrt(top / np.maximum(total, 1)))
            best[~letters], score[~letters] = len(filters.languages), 0
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(names[best], pa.string()), pa.array(score)],
                                             ["doc_id", "text_key", "lang_pred", "score"])

    return rows.mapInArrow(run, "doc_id long, text_key long, lang_pred string, score double")
