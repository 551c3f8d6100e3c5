"""Near-duplicate documents by MinHash.

Each distinct set of five-word shingles gets the minima of many universal
hashes.  Sets that agree on a whole band of minima share a bucket; pairs from
a bucket are checked on their signatures and then on their full sets, and
linked documents form connected components.

No bucket is expanded into all of its pairs.  Its members are first compared
with one of them, the hub that shares most buckets with others; a bucket whose
members are then all connected is done.  What stays undecided is told apart by
how the sets differ from what most members of the bucket hold: two of them can
only be similar if they are close to that centre or share differences from it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from escalade.llm.components import components
from escalade.llm.hashing import constants, mix64, shingles, text_parts, word_hashes
from escalade.llm.stored import stored


#: Up to this many undecided members of a bucket are compared with each other, at most two and a half pairs for each.
FEW = 6


@dataclass(frozen=True)
class MinHash:
    """Sets are linked when ``100 * intersection >= percent * union``.

    With 24 bands of 5 minima two sets of similarity 0.85 share no bucket once
    in a million; the signature check lets pass what lies up to five standard
    errors below the threshold.
    """

    percent: int = 85
    words: int = 5
    bands: int = 24
    rows: int = 5

    @property
    def minima(self) -> int:
        return self.bands * self.rows

    @property
    def least_agreement(self) -> int:
        p = self.percent / 100
        return int(self.minima * max(0.0, p - 5 * (p * (1 - p) / self.minima) ** 0.5))


def _binary(rows: np.ndarray) -> pa.Array:
    """One binary value for each row of a matrix."""
    rows = np.ascontiguousarray(rows)
    width = rows.shape[1] * rows.itemsize
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * np.int32(width)
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(rows)])


def shingle_sets(texts: pa.Array, words: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Runs of texts: the first row, and each text's sorted distinct shingle hashes."""
    for row, _, data, bounds in text_parts(texts, 1 << 19):
        grams, at = shingles(*word_hashes(data, bounds), words)
        yield row, [np.unique(grams[a:b]) for a, b in zip(at[:-1], at[1:])]


def sign(docs: DataFrame, how: MinHash) -> DataFrame:
    """``doc_id, text_key, n_shingles, node, signature`` of each row.

    ``node`` is a 128-bit hash of the shingle set and names it; ``text_key``
    tells apart rows that repeat a doc_id.  Texts without words have no node.
    """
    multipliers, shifts = constants(5, how.minima), constants(6, how.minima)

    def run(batches):
        for batch in batches:
            size, node, sig = [], [], []
            for _, sets in shingle_sets(batch.column(2), how.words):
                n = np.array([len(s) for s in sets], np.int64)
                flat = np.concatenate(sets)
                starts = np.concatenate([[0], np.cumsum(n)[:-1]])[n > 0]
                size.append(n)
                name, minima = np.zeros((len(n), 2), np.uint64), np.zeros((len(n), how.minima), np.uint32)
                if len(starts):
                    name[n > 0, 0] = np.add.reduceat(mix64(flat + multipliers[0]), starts)
                    name[n > 0, 1] = np.add.reduceat(mix64(flat + multipliers[1]), starts)
                    least, product = np.empty((how.minima, len(starts)), np.uint64), np.empty_like(flat)
                    for i in range(how.minima):
                        np.multiply(flat, multipliers[i], out=product)
                        product += shifts[i]
                        np.minimum.reduceat(product, starts, out=least[i])
                    minima[n > 0] = (least >> np.uint64(32)).T.astype(np.uint32)
                node.append(name)
                sig.append(minima)
            if size:
                size = np.concatenate(size)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(size), _binary(np.concatenate(node)), _binary(np.concatenate(sig))],
                    ["doc_id", "text_key", "n_shingles", "node", "signature"])

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    return rows.mapInArrow(run, "doc_id long, text_key long, n_shingles long, node binary, signature binary")


def _buckets(sets: DataFrame, how: MinHash) -> DataFrame:
    """``bucket, node``: one row for each set and band."""
    salt = constants(7, how.bands)

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                sig = np.stack([np.frombuffer(x.as_buffer(), np.uint32) for x in batch.column(1)]).astype(np.uint64)
                key = np.zeros((len(sig), how.bands), np.uint64) + salt
                for i in range(how.rows):
                    key = mix64(key + sig[:, i::how.rows])
                nodes = batch.column(0).take(pa.array(np.repeat(np.arange(len(sig)), how.bands)))
                yield pa.RecordBatch.from_arrays([pa.array(key.ravel().view(np.int64)), nodes], ["bucket", "node"])

    return sets.select("node", "signature").mapInArrow(run, "bucket long, node binary")


def _similar(pairs: DataFrame, sets: DataFrame, texts: DataFrame, how: MinHash) -> DataFrame:
    """The pairs ``u, v`` whose signatures agree often enough and whose full sets reach the threshold."""

    def signatures_agree(batches):
        for batch in batches:
            if batch.num_rows:
                a, b = (np.stack([np.frombuffer(x.as_buffer(), np.uint32) for x in batch.column(i)]) for i in (2, 3))
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["u", "v"]).filter(
                    pa.array((a == b).sum(axis=1) >= how.least_agreement))

    def sets_agree(batches):
        for batch in batches:
            keep = np.zeros(batch.num_rows, bool)
            left = (s for _, sets in shingle_sets(batch.column(2), how.words) for s in sets)
            right = (s for _, sets in shingle_sets(batch.column(3), how.words) for s in sets)
            for i, (a, b) in enumerate(zip(left, right)):
                both = len(np.intersect1d(a, b, assume_unique=True))
                keep[i] = 100 * both >= how.percent * (len(a) + len(b) - both)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["u", "v"]).filter(pa.array(keep))

    def joined(links, values, value):
        for end in ("u", "v"):
            links = links.join(values.select(F.col("node").alias(end), F.col(value).alias(f"{value}_{end}")), end)
        return links.select("u", "v", f"{value}_u", f"{value}_v")

    likely = joined(pairs, sets, "signature").mapInArrow(signatures_agree, "u binary, v binary")
    return joined(likely, texts, "text").mapInArrow(sets_agree, "u binary, v binary")


def _set_arrays(texts: DataFrame, how: MinHash) -> DataFrame:
    """``node, shingles``: the full set of each text as an array."""

    def run(batches):
        for batch in batches:
            for row, sets in shingle_sets(batch.column(1), how.words):
                ends = np.cumsum([0] + [len(s) for s in sets]).astype(np.int32)
                flat = pa.array(np.concatenate(sets).view(np.int64))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(sets)), pa.ListArray.from_arrays(pa.array(ends), flat)], ["node", "shingles"])

    return texts.select("node", "text").mapInArrow(run, "node binary, shingles array<long>")


def _differences(members: DataFrame, texts: DataFrame, how: MinHash) -> DataFrame:
    """How each set of ``bucket, node, label, n`` differs from its bucket's centre: ``bucket, node, label, excess, apart``.

    A bucket's centre is the set of shingles that more than half of its members
    hold, and D(x), the column ``apart``, is what x has beyond the centre or lacks
    of it.  Sets x and y differ in ``|D(x)| + |D(y)| - 2 |D(x) & D(y)|`` shingles,
    and are similar if that is at most ``(100 - percent) / (100 + percent)`` of
    ``|x| + |y|``.  With ``excess(x) = (100 + percent) |D(x)| - (100 - percent) |x|``
    this reads ``2 (100 + percent) |D(x) & D(y)| >= excess(x) + excess(y)``.
    """
    rows = stored(members.join(_set_arrays(texts, how), "node"), "members")
    held = rows.select("bucket", "n", F.explode("shingles").alias("s")).groupBy("bucket", "n", "s").agg(F.count("*").alias("times"))
    centre = held.where(2 * F.col("times") > F.col("n")).groupBy("bucket").agg(F.collect_list("s").alias("centre"))
    none = F.array().cast("array<long>")
    rows = rows.join(centre, "bucket", "left").withColumn("centre", F.coalesce("centre", none))
    rows = rows.withColumn("apart", F.concat(F.array_except("shingles", "centre"), F.array_except("centre", "shingles")))
    excess = (100 + how.percent) * F.size("apart") - (100 - how.percent) * F.size("shingles")
    return stored(rows.select("bucket", "node", "label", excess.alias("excess"), "apart"), "differences")


def _pairs_with_central(rows: DataFrame) -> DataFrame:
    """Pairs ``u, v`` of each bucket's member of least excess and every other.

    Where the excesses of two sets add up to nothing or less, both are similar to that member.
    """
    least = rows.groupBy("bucket").agg(F.min(F.struct("excess", "node", "label")).alias("least"))
    return rows.join(least, "bucket").where(F.col("label") != F.col("least.label")).select(F.col("least.node").alias("u"), F.col("node").alias("v"))


def _pairs_by_difference(rows: DataFrame, labels: DataFrame, how: MinHash) -> DataFrame:
    """Pairs ``u, v`` that may still link what ``labels`` leaves apart within a bucket.

    Any two similar sets that the central member does not link share differences
    from the centre; with these in order of rarity, the first one shared must
    leave enough of them to come.  The members under a bucket's most common
    label, its main ones, are not compared with each other.
    """
    far = 2 * (100 + how.percent)
    rows = rows.drop("label").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    sizes = rows.groupBy("bucket", "label").agg(F.count("*").alias("n"))
    main = sizes.groupBy("bucket").agg(F.max(F.struct("n", "label")).alias("main"), F.sum("n").alias("n")).where("n > main.n")
    rows = stored(rows.join(main.select("bucket", F.col("main.label").alias("main")), "bucket").select(
        "bucket", "node", "label", "excess", "apart", (F.col("label") != F.col("main")).alias("outside")), "apart")
    least = rows.groupBy("bucket").agg(F.min("excess").alias("least"), F.min(F.when(F.col("outside"), F.col("excess"))).alias("least_outside"))

    single = rows.select("bucket", "node", "outside", F.explode("apart").alias("s"))
    shared = single.groupBy("bucket", "s").agg(F.count("*").alias("times"), F.max("outside").alias("reaches")).where("times > 1 and reaches")
    order = single.join(shared, ["bucket", "s"]).groupBy("bucket", "node").agg(F.sort_array(F.collect_list(F.struct("times", "s"))).alias("order"))
    order = order.join(rows.drop("apart"), ["bucket", "node"]).join(least, "bucket")
    partner = F.when(F.col("outside"), F.col("least")).otherwise(F.col("least_outside"))
    order = order.select("bucket", "node", "label", "outside", "excess", partner.alias("partner"), F.size("order").alias("all"), F.posexplode("order").alias("at", "one"))
    order = order.select("bucket", "node", "label", "outside", "excess", "partner", (far * (F.col("all") - F.col("at"))).alias("rest"), F.col("one.s").alias("s"))
    order = stored(order.where(F.col("rest") >= F.col("excess") + F.col("partner")).drop("partner"), "order")
    other = order.select("bucket", "s", *[F.col(c).alias(f"{c}_v") for c in ("node", "label", "outside", "excess", "rest")])
    need = F.col("excess") + F.col("excess_v")
    once = ~F.col("outside_v") | (F.col("node") < F.col("node_v"))
    pairs = order.where("outside").join(other, ["bucket", "s"]).where(
        once & (F.col("label") != F.col("label_v")) & (need > 0) & (F.least("rest", "rest_v") >= need))
    return pairs.select(F.col("node").alias("u"), F.col("node_v").alias("v"))


def _links(docs: DataFrame, sets: DataFrame, how: MinHash) -> DataFrame | None:
    """``node, label`` of every set linked with another, or None where there are none."""
    members = _buckets(sets, how)
    shared = members.groupBy("bucket").count().where("count > 1")
    members = stored(members.join(shared, "bucket"), "buckets")
    if members.isEmpty():
        return None
    company = members.groupBy("node").agg(F.sum("count").alias("company"))
    wanted = company.select("node").join(sets.select("node", "doc_id", "text_key"), "node")
    keyed = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    same = keyed["doc_id"].eqNullSafe(wanted["doc_id"]) & (keyed["text_key"] == wanted["text_key"])
    texts = stored(keyed.join(wanted, same).select("node", "text").dropDuplicates(["node"]), "texts")

    def compared(pairs):
        pairs = pairs.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct()
        return _similar(pairs, sets, texts, how)

    members = members.select("bucket", "node").join(company, "node")
    hubs = members.groupBy("bucket").agg(F.max(F.struct("company", "node")).alias("hub"))
    members = stored(members.join(hubs, "bucket").select("bucket", "node", F.col("hub.node").alias("hub")), "hubs")
    labels = stored(components(compared(members.where("node != hub").select(F.col("hub").alias("u"), F.col("node").alias("v")))), "labels")

    rest = members.where("node != hub").select("bucket", "node").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    state = rest.groupBy("bucket").agg(F.count("*").alias("n"), F.min("label").alias("first"), F.max("label").alias("last"))
    rest = stored(rest.join(state.where("first != last").select("bucket", "n"), "bucket"), "undecided")
    few, many = rest.where(F.col("n") <= FEW), rest.where(F.col("n") > FEW)
    other = few.select("bucket", F.col("node").alias("v"), F.col("label").alias("other"))
    pairs = few.join(other, "bucket").where((F.col("node") < F.col("v")) & (F.col("label") != F.col("other"))).select(F.col("node").alias("u"), "v")
    if many.isEmpty():
        return components(compared(pairs).union(labels.select("node", "label")))
    rows = _differences(many, texts.join(many.select("node").distinct(), "node"), how)
    labels = stored(components(compared(pairs.union(_pairs_with_central(rows))).union(labels.select("node", "label"))), "labels")
    return components(compared(_pairs_by_difference(rows, labels, how)).union(labels.select("node", "label")))


def near_duplicates(docs: DataFrame, how: MinHash = MinHash()) -> DataFrame:
    """Group documents whose shingle sets are alike, directly or through others.

    Reads ``doc_id`` and ``text`` and returns one row per row of ``docs``:
    ``doc_id, text_key, n_shingles, component_id, group_key, kept``.
    ``component_id`` is the smallest doc_id of the group; each row that carries
    it is kept.  ``group_key`` tells groups apart even where doc_ids repeat or
    are null, and is null for texts without words.  Texts
    that are null, empty or without words are linked with nothing and kept.
    Equal texts always share a group.  Rows without a doc_id give way to any
    that has one.  ``text_key`` is ``xxhash64(text)`` and tells apart rows that
    repeat a doc_id.
    """
    signed = stored(sign(docs, how), "signatures")
    sets = signed.where("n_shingles > 0").groupBy("node").agg(
        F.min(F.struct("doc_id", "text_key", "signature")).alias("first")).select("node", "first.*")
    sets = stored(sets, "sets")
    labels = _links(docs, sets, how)
    rows = signed.select("doc_id", "text_key", "n_shingles", "node")
    if labels is not None:
        rows = rows.join(labels, "node", "left").withColumn("node", F.coalesce("label", "node")).drop("label")
    named = rows.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("least"))
    rows = rows.join(named, "node", "left")
    group = F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("doc_id"))
    return rows.select("doc_id", "text_key", "n_shingles", group.alias("component_id"),
                       F.when(F.col("n_shingles") > 0, F.col("node")).alias("group_key")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
