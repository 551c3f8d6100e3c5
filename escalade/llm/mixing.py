"""Mixing sources to target weights.

Every source gets a target in words.  Its documents are cut by hash into
blocks, and the source is drawn block by block, more than once where the
target is larger than the source.  A splitting tree divides the draws among
output shards: each node deals its draws to two halves by a multivariate
hypergeometric sample, so every shard gets a random mix with exact totals.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from escalade.llm.rows import keyed, same_row, unpacked
from escalade.llm.stored import stored
from escalade.operators.running import running_sums


@dataclass(frozen=True)
class MixPlan:
    """``weights`` go to the sources in order of code point, null last, and repeat.

    No source is used more than ``most_repeats`` times over.
    """

    weights: Sequence[float] = (5, 2, 1)
    most_repeats: int = 3
    block_words: int = 100_000
    shard_words: int = 5_000_000
    seed: int = 11


def targets(sizes: Sequence[int], plan: MixPlan) -> list[float]:
    """Words for each source: all words shared by weight, the excess over the cap shared anew until none is above."""
    weight = np.array([plan.weights[i % len(plan.weights)] for i in range(len(sizes))], float)
    cap = plan.most_repeats * np.array(sizes, float)
    out, free = np.zeros(len(sizes)), np.ones(len(sizes), bool)
    while free.any():
        share = (float(sum(sizes)) - cap[~free].sum()) * weight / weight[free].sum()
        above = free & (share > cap)
        if not above.any():
            out[free] = share[free]
            break
        free &= ~above
    return [float(x) for x in np.where(free, out, cap)]


def split_draws(draws: Sequence[int], shards: int, seed: int, first: int, last: int):
    """``shard, source, first draw, number of draws`` for the shards ``first`` to ``last - 1``.

    Walks the tree from the root and enters only nodes that hold one of them.
    A node's sample depends on the seed and the node alone.
    """
    def node(low: int, high: int, count: np.ndarray, offset: np.ndarray):
        if high <= first or low >= last:
            return
        if high - low == 1:
            for source in np.flatnonzero(count):
                yield low, int(source), int(offset[source]), int(count[source])
            return
        middle = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        take = round(int(count.sum()) * (middle - low) / (high - low))
        left = np.zeros_like(count)
        # The conditional distributions of the sample, source by source.
        rest = int(count.sum())
        for source in np.flatnonzero(count):
            rest -= int(count[source])
            left[source] = rng.hypergeometric(int(count[source]), rest, take) if take and rest else min(take, int(count[source]))
            take -= int(left[source])
        yield from node(low, middle, left, offset)
        yield from node(middle, high, count - left, offset + left)

    count = np.array(draws, np.int64)
    yield from node(0, shards, count, np.zeros_like(count))


def mix_sources(docs: DataFrame, plan: MixPlan = MixPlan()) -> DataFrame:
    """What the mix takes of each document.

    Reads ``doc_id``, ``text`` and ``source`` and returns one row per row of
    ``docs``: ``doc_id, text_key, size, source_size, target, taken, copies``.
    Sizes are words between white space; a null text has none.  ``copies``
    lists ``shard, place, words`` for each time that the mix holds the
    document, whole but for at most one document of a source, which is cut
    where the source reaches its target.  Within a shard the rows are in the
    order of ``place``, a random number.  One row per source reaches the driver.
    """
    spark = docs.sparkSession
    words = F.size(F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))).cast("long")
    rows = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"),
                              F.col("source").cast("string").alias("source"), words.alias("size")), "sizes")
    sources = rows.groupBy("source").agg(F.sum("size").alias("size")).collect()
    sources.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["size"] for r in sources]
    goals = targets(sizes, plan)
    blocks = [max(1, -(-n // plan.block_words)) for n in sizes]
    whole = [int(round(g) // n) if n else 0 for g, n in zip(goals, sizes)]
    table = spark.createDataFrame(
        [(i, r["source"], n, g, b, w, round(g) - w * n) for i, (r, n, g, b, w) in enumerate(zip(sources, sizes, goals, blocks, whole))],
        "number int, source string, source_size long, target double, blocks int, whole int, rest long")

    # A document's place in its source: a block by hash, then a random order within the block.
    place = F.xxhash64(F.lit(plan.seed), "doc_id", "text_key")
    rows = rows.join(F.broadcast(table), rows["source"].eqNullSafe(table["source"])).drop("source")  # one row per source
    rows = rows.withColumns({"place": place, "block": F.pmod(place, F.col("blocks")).cast("int")})
    blocked = rows.groupBy("number", "block").agg(F.sum("size").alias("words"), F.first("whole").alias("whole"), F.first("rest").alias("rest"))
    blocked = running_sums(blocked, "number", "block", ["words"])
    blocked = blocked.withColumn("left", F.greatest(F.col("rest") - F.col("words_before"), F.lit(0))).drop("rest", "words_before")
    blocked = blocked.withColumn("draws", F.col("whole") + (F.col("left") > 0).cast("int"))
    # Draws of a source are numbered block by block, so its repeats of a block may go to different shards.
    blocked = stored(running_sums(blocked, "number", "block", ["draws"]), "blocks")

    draws = np.zeros(len(sources), np.int64)
    for r in blocked.groupBy("number").agg(F.sum("draws").alias("n")).collect():
        draws[r["number"]] = r["n"]
    shards = max(1, -(-sum(sizes) // plan.shard_words))

    def deal(frames):
        for frame in frames:
            for first in frame["id"]:
                yield pd.DataFrame(split_draws(draws, shards, plan.seed, first, first + 64), columns=["shard", "number", "first", "n"])

    dealt = spark.range(0, shards, 64).mapInPandas(deal, "shard long, number int, first long, n long")
    dealt = dealt.select("shard", "number", F.explode(F.expr("sequence(first, first + n - 1)")).alias("draw"))
    drawn = blocked.where("draws > 0").select(
        "number", "block", F.posexplode(F.expr("sequence(draws_before, draws_before + draws - 1)")).alias("turn", "draw"))
    shards_of = drawn.join(dealt, ["number", "draw"]).groupBy("number", "block").agg(
        F.array_sort(F.collect_list(F.struct("turn", "shard"))).alias("shards"))
    blocked = blocked.join(shards_of, ["number", "block"], "left").select("number", "block", "left", "shards")

    earlier = F.coalesce(F.sum("size").over(Window.partitionBy("number", "block").orderBy("place", "doc_id", "text_key").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    rows = rows.join(blocked, ["number", "block"]).withColumn("extra", F.greatest(F.lit(0), F.least("size", F.col("left") - earlier)))
    used = F.transform(F.coalesce("shards", F.array().cast("array<struct<turn:int,shard:long>>")), lambda x: F.struct(
        x["shard"].alias("shard"), F.xxhash64("place", x["turn"]).alias("place"),
        F.when(x["turn"] < F.col("whole"), F.col("size")).otherwise(F.col("extra")).alias("words")))
    rows = rows.withColumn("copies", F.filter(used, lambda x: x["words"] > 0))
    taken = F.aggregate("copies", F.lit(0).cast("long"), lambda n, x: n + x["words"])
    return rows.select("doc_id", "text_key", "size", "source_size", "target", taken.alias("taken"), "copies")


def mixed_documents(docs: DataFrame, plan: MixPlan = MixPlan()) -> DataFrame:
    """The mix itself: the columns of ``docs``, one row per copy, shard by shard in random order.

    A document that is cut keeps its first words.  Rows that repeat both
    doc_id and text are drawn alike.
    """
    drawn = mix_sources(docs, plan).groupBy("doc_id", "text_key").agg(F.max(F.struct("taken", "size", "copies")).alias("mix"))
    copies = drawn.select("doc_id", "text_key", "mix.size", F.explode("mix.copies").alias("copy"))
    rows = keyed(docs)
    rows = rows.join(copies, same_row(rows, copies))
    words = F.regexp_extract_all(F.col("row.text"), F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    text = F.when(F.col("copy.words") < F.col("size"), F.array_join(F.slice(words, 1, F.col("copy.words").cast("int")), "")).otherwise(F.col("row.text"))
    return rows.repartition("copy.shard").sortWithinPartitions("copy.shard", "copy.place").select(*unpacked(docs, text=text))
