"""Exact deduplication by deterministic block naming.

Texts are cut into blocks of fixed size.  Sorting the distinct blocks gives
each an integer name; then the names of adjacent blocks are paired, the
distinct pairs sorted and named, and so on until one name stands for the whole
text.  Equal texts, and only they, end with equal names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from escalade.llm.stored import stored

ROW = ["doc_id", "text_sha256"]


def _named(rows: DataFrame, key: list[str], groups: int) -> DataFrame:
    """Replace the columns ``key`` by ``name``, an integer that stands for their values.

    Distinct values are sorted within ``groups`` groups of their hash, so the
    names depend on the data alone and no task sorts more than its share.
    """
    distinct = rows.select(*key).distinct().withColumn("group", F.pmod(F.xxhash64(*key), F.lit(groups)))
    place = F.row_number().over(Window.partitionBy("group").orderBy(*key))
    names = distinct.select(*key, (place.cast("long") * groups + F.col("group")).alias("name"))
    return rows.join(names, key).drop(*key)


def _blocks(docs: DataFrame, size: int, seed: int) -> DataFrame:
    """One row per block; an empty text has one empty block.  ``a, b`` are a 128-bit hash of the block."""
    text = F.coalesce(F.col("text"), F.lit(""))
    cut = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.sha2(text, 256).alias("text_sha256"),
                      F.when(text == "", F.array(F.lit(""))).otherwise(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{size}}}"), F.lit(0))).alias("blocks"))
    rows = cut.select(*ROW, F.size("blocks").alias("n"), F.posexplode("blocks").alias("place", "block"))
    return rows.withColumns({"a": F.xxhash64(F.lit(seed), "block"), "b": F.xxhash64(F.lit(~seed), "block")})


def _fingerprinted(docs: DataFrame, size: int) -> DataFrame:
    """Blocks under a hash that no two different blocks share, which comparing their contents has shown."""
    seed = 0
    while True:
        contents = _blocks(docs, size, seed).select("a", "b", "block").distinct()
        if contents.groupBy("a", "b").count().where("count > 1").limit(1).count() == 0:
            return _blocks(docs, size, seed).drop("block")
        seed += 1


def name_texts(docs: DataFrame, block: int = 4096, groups: int = 4096) -> DataFrame:
    """``doc_id, text_sha256, level, name, copies`` for each distinct pair of doc_id and text.

    Two texts are equal exactly when ``level`` and ``name`` are.  ``copies``
    counts the rows that repeat the pair.
    """
    rows = stored(_fingerprinted(docs, block), "blocks")
    copies = rows.where("place = 0").groupBy(*ROW).agg(F.count("*").alias("copies"))
    most = rows.agg(F.max("n")).first()[0] or 1
    rows = stored(_named(rows.distinct(), ["a", "b"], groups), "names")
    level, whole = 0, []
    while True:
        whole.append(rows.where("n = 1").select(*ROW, F.lit(level).alias("level"), "name"))
        if most <= 1:
            break
        left, right = (F.max(F.when(F.col("place") % 2 == side, F.col("name"))) for side in (0, 1))
        pairs = rows.where("n > 1").groupBy(*ROW, F.floor(F.col("place") / 2).alias("place"), F.ceil(F.col("n") / 2).alias("n")).agg(
            left.alias("a"), F.coalesce(right, F.lit(0)).alias("b"))
        rows = stored(_named(pairs, ["a", "b"], groups), "names")
        most, level = -(-most // 2), level + 1
    names = whole[0]
    for more in whole[1:]:
        names = names.union(more)
    match = names["doc_id"].eqNullSafe(copies["doc_id"]) & (names["text_sha256"] == copies["text_sha256"])
    return names.join(copies, match).select(names["doc_id"], names["text_sha256"], "level", "name", "copies")


def exact_duplicates(docs: DataFrame, block: int = 4096) -> DataFrame:
    """Find equal texts; of each group the row with the largest doc_id stays.

    Reads ``doc_id`` and ``text`` (null counts as empty) and returns one row
    per row of ``docs``: ``doc_id, keep_id, group_size, kept, text_sha256``.
    Of rows that repeat both doc_id and text one stays; rows without a doc_id
    stay only where no row of the group has one.
    """
    names = stored(name_texts(docs, block), "texts")
    groups = names.groupBy("level", "name").agg(F.max("doc_id").alias("keep_id"), F.sum("copies").alias("group_size"))
    rows = names.join(groups, ["level", "name"]).withColumn("copy", F.explode(F.expr("sequence(1L, copies)")))
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)
    return rows.select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256")
