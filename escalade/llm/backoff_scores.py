"""Stupid-backoff language-model scores of documents against all other documents.

The n-gram count table is partitioned by hash.  Documents come in blocks; a
block sends each partition its distinct n-grams with their counts as packed
arrays, gets back the counts over the whole collection in the same order, and
sums the scores of its documents.  No row per word crosses the network.
"""

from __future__ import annotations

from math import ceil, log, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from escalade.llm.hashing import ngram_hashes, text_parts, word_hashes


def _pack(values: np.ndarray) -> bytes:
    """Integers as byte planes of the narrowest width, which shuffle compression shrinks well."""
    width = next(w for w in (1, 2, 4, 8) if not len(values) or int(values.max()) < 1 << 8 * w)
    return bytes([width]) + values.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8, offset=1).reshape(packed[0], -1)
    return np.ascontiguousarray(planes.T).view(f"<u{packed[0]}").ravel().astype(np.uint64)


class _Block:
    """The n-grams of a block of documents, of order 0 (the empty one, which counts words) up."""

    def __init__(self, texts: pa.ChunkedArray, order: int, bits: int):
        data, bounds = next(((d, b) for _, _, d, b in text_parts(texts, 1 << 62)), (np.zeros(0, np.uint8), np.zeros(1, np.int64)))
        words, self.bounds = word_hashes(data, bounds)
        self.doc = np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))
        left = self.bounds[self.doc + 1] - np.arange(len(words))
        self.grams, self.place, self.whole = [], [], []
        for n in range(order + 1):
            whole = left >= n
            hashes = ngram_hashes(words, self.bounds, n)[whole] >> np.uint64(64 - bits) if n else np.zeros(len(words), np.uint64)
            grams, place = np.unique(hashes, return_inverse=True)
            self.grams.append(grams)
            self.place.append(place)
            self.whole.append(whole)

    def elsewhere(self, n: int, totals: np.ndarray) -> np.ndarray:
        """At each word, how often other documents hold the n-gram that begins there."""
        doc = self.doc[self.whole[n]]
        _, pair, own = np.unique(doc * len(self.grams[n]) + self.place[n], return_inverse=True, return_counts=True)
        out = np.zeros(len(self.doc))
        out[self.whole[n]] = totals[self.place[n]].astype(np.float64) - own[pair]
        return out


def backoff_scores(docs: DataFrame, order: int = 3, backoff: float = 0.4, block_bytes: int = 6 << 20) -> DataFrame:
    """Score every word by the words before it and sum the logarithms per document.

    A word's score is the count of the longest n-gram up to ``order`` words
    that ends with it and occurs elsewhere, divided by the count of its first
    words, times ``backoff`` for each order given up; a word that occurs
    nowhere else scores as one occurrence, given up once more.  Counts cover all of
    ``docs`` except the scored document itself.

    Returns ``doc_id, text_key, n_words, log_score, mean_log_score`` per row;
    texts without words score 0, with a null mean.  Hashes are kept to so many
    bits that an n-gram is taken for another once in some 100,000 cases at any
    size of the collection.
    """
    size = docs.agg(F.sum(F.octet_length("text")).alias("n")).first()["n"] or 1
    blocks = ceil(size / block_bytes)
    bits = min(64, ceil(log2(size)) + 17)
    edges = np.array([(i << bits) // blocks for i in range(blocks)], np.uint64)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    rows = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text_key"), F.lit(blocks)))

    def count(table: pa.Table) -> pa.Table:
        block, out = _Block(table["text"], order, bits), []
        for n, (grams, place) in enumerate(zip(block.grams, block.place)):
            counts = np.bincount(place, minlength=len(grams)).astype(np.uint64)
            cut = np.append(np.searchsorted(grams, edges), len(grams))
            for part, (a, b) in enumerate(zip(cut[:-1], cut[1:])):
                if a < b:
                    steps = np.diff(grams[a:b], prepend=np.uint64(0))
                    out.append({"part": part, "block": table["block"][0].as_py(), "n": n, "grams": _pack(steps), "counts": _pack(counts[a:b])})
        return pa.Table.from_pylist(out, pa.schema([("part", pa.int64()), ("block", pa.int64()), ("n", pa.int64()), ("grams", pa.binary()), ("counts", pa.binary())]))

    def add_up(table: pa.Table) -> pa.Table:
        totals: list[bytes | None] = [None] * len(table)
        order_of = table["n"].to_numpy()
        for n in np.unique(order_of):
            mine = np.flatnonzero(order_of == n)
            grams = [np.cumsum(_unpack(table["grams"][int(i)].as_py())) for i in mine]
            counts = np.concatenate([_unpack(table["counts"][int(i)].as_py()) for i in mine])
            _, place = np.unique(np.concatenate(grams), return_inverse=True)
            total = np.bincount(place, weights=counts).astype(np.uint64)[place]
            for i, part in zip(mine, np.split(total, np.cumsum([len(g) for g in grams])[:-1])):
                totals[i] = _pack(part)
        return table.select(["part", "block", "n"]).append_column("totals", pa.array(totals, pa.binary()))

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        block = _Block(left["text"], order, bits)
        parts = right.sort_by("part")
        parts_n = parts["n"].to_numpy()
        begin = block.bounds[block.doc]
        at = np.arange(len(begin))
        for n in range(order + 1):
            mine = [_unpack(parts["totals"][int(i)].as_py()) for i in np.flatnonzero(parts_n == n)]
            count = block.elsewhere(n, np.concatenate(mine) if mine else np.zeros(0))
            if n == 0:
                value = -np.log(np.maximum(count, 1))
            else:
                # The n-gram that ends at a word begins n - 1 words before it.
                ends = np.maximum(at - n + 1, 0)
                seen = (at - n + 1 >= begin) & (count[ends] > 0)
                ratio = np.log(np.where(seen, count[ends], 1)) - np.log(np.where(seen, shorter[ends], 1))
                value = np.where(seen, ratio, value + log(backoff) * (at - n + 1 >= begin))
            shorter = count
        words = np.diff(block.bounds)
        total = np.bincount(block.doc, weights=value, minlength=len(words))
        mean = pa.array(total / np.maximum(words, 1), mask=words == 0)
        return pa.Table.from_arrays([left["doc_id"], left["text_key"], pa.array(words), pa.array(total), mean],
                                    ["doc_id", "text_key", "n_words", "log_score", "mean_log_score"])

    counts = rows.groupBy("block").applyInArrow(count, "part long, block long, n long, grams binary, counts binary")
    totals = counts.groupBy("part").applyInArrow(add_up, "part long, block long, n long, totals binary")
    return rows.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(
        score, "doc_id long, text_key long, n_words long, log_score double, mean_log_score double")
