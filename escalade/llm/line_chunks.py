"""Removal of multi-line passages that occur more than once in a collection.

Chunks overlap: one begins at every line and ends with the next line that is
not blank, and a long line is also a chunk of its own.  A passage that occurs
again is therefore covered by equal chunks from its first line to its last,
whatever surrounds it.  Of equal chunks the first one stays.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from escalade.llm.hashing import SPACE, constants, line_hashes, mix64, text_parts
from escalade.llm.rows import keyed, same_row, unpacked
from escalade.llm.stored import stored


CHUNK = "doc_id long, text_key long, first_line long, n_lines long, a long, b long"


def _chunks(docs: DataFrame, long_line: int) -> DataFrame:
    """Place and hash of every chunk: two lines with the blank ones between them, or one long line."""
    k = constants(11, 6)
    names = [c.split()[0] for c in CHUNK.split(", ")]

    def run(batches):
        for batch in batches:
            for row, end, data, bounds in text_parts(batch.column(2)):
                lines, start, stop, at = line_hashes(data, bounds)
                filled = np.concatenate([[0], np.cumsum(~SPACE[data])])
                first = np.flatnonzero(filled[stop] > filled[start])
                if not len(first):
                    continue
                size = np.diff(np.append(first, len(lines)))
                place = (np.arange(first[0], len(lines)) - np.repeat(first, size)).astype(np.uint64)
                doc = np.searchsorted(at, first, "right") - 1
                pair = np.flatnonzero(doc[1:] == doc[:-1])
                alone = np.flatnonzero((stop - start)[first] >= long_line)
                hashes = []
                for i in (0, 3):
                    # A line with the blank ones below it, then the line that follows.
                    upper = np.add.reduceat(mix64(lines[first[0]:] + place * k[i]) * k[i], first - first[0])
                    hashes.append(np.concatenate([mix64(upper[pair] * k[i + 1] + lines[first[pair + 1]]), mix64(lines[first[alone]] * k[i + 2])]))
                count = np.concatenate([size[pair] + 1, np.ones(len(alone), np.int64)])
                chosen = np.concatenate([pair, alone])
                ids = pa.array(row + doc[chosen])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(ids), batch.column(1).take(ids), pa.array(first[chosen] - at[doc[chosen]]), pa.array(count),
                     *[pa.array(x.view(np.int64)) for x in hashes]], names)

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    return rows.mapInArrow(run, CHUNK)


def _ambiguous(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """``a, b`` of the repeated chunks whose bytes differ although their hashes are equal."""
    places = repeated.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("first_line", "n_lines", "a", "b")).alias("chunks"))
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    texts = texts.join(places, same_row(texts, places)).select("chunks", F.split("text", "\n", -1).alias("lines"))
    contents = texts.select(F.expr("""
        inline(transform(chunks, c -> struct(c.a, c.b, array_join(slice(lines, int(c.first_line) + 1, int(c.n_lines)), '\n') as chunk)))
    """))
    return contents.groupBy("a", "b").agg(F.min("chunk").alias("low"), F.max("chunk").alias("high")).where("low != high").select("a", "b")


def remove_repeated_chunks(docs: DataFrame, long_line: int = 160) -> DataFrame:
    """Remove from every text the passages that an earlier text, or itself further up, holds too.

    Reads ``doc_id`` and ``text`` and returns the rows of ``docs`` with the
    text that is left and ``removed_lines`` (a column of that name is
    replaced).  Earlier means a smaller doc_id, rows without one first; rows
    equal in doc_id and text count as one and stay equal.  A passage is a run
    of two or more lines that are not blank, with the blank ones between them,
    or one line of at least ``long_line`` bytes; other lines stay.  It goes
    from its first to its last line.  A text made of repeated passages alone
    keeps at most blank lines, a null text stays null.

    Passages are equal when their bytes are: the bytes behind equal hashes are
    compared, and a hash that two contents share removes nothing.
    """
    places = stored(_chunks(docs, long_line).distinct(), "chunks")
    # One row per chunk, stored before each join: adaptive execution can then split a chunk that very many documents hold.
    shared = stored(places.groupBy("a", "b").agg(F.count("*").alias("n")).where("n > 1").select("a", "b"), "shared")
    repeated = stored(places.join(shared, ["a", "b"]), "repeated")
    first = repeated.groupBy("a", "b").agg(F.min(F.struct("doc_id", "text_key", "first_line")).alias("first"))
    first = stored(first.join(_ambiguous(docs, repeated), ["a", "b"], "left_anti"), "first")
    # A chunk that overlaps its own first occurrence is part of it.
    own = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_key") == F.col("first.text_key"))
    later = repeated.join(first, ["a", "b"]).where(~(own & (F.col("first_line") < F.col("first.first_line") + F.col("n_lines"))))
    gone = later.groupBy("doc_id", "text_key").agg(
        F.array_sort(F.collect_list(F.struct("first_line", (F.col("first_line") + F.col("n_lines")).alias("end")))).alias("gone"))

    rows = keyed(docs)
    rows = rows.join(gone, same_row(rows, gone), "left").select("row", "gone")
    # What stays lies between the removed runs of lines; in this order no run ends before an earlier one.
    left = F.expr("""
        flatten(transform(sequence(0, size(gone)), i -> slice(lines,
            int(if(i = 0, 0, gone[i - 1].end)) + 1,
            greatest(0, int(if(i = size(gone), size(lines), gone[i].first_line) - if(i = 0, 0, gone[i - 1].end))))))
    """)
    rows = rows.withColumn("lines", F.when(F.col("gone").isNotNull(), F.split(F.col("row.text"), "\n", -1)))
    rows = rows.withColumn("left", F.when(F.col("gone").isNotNull(), left))
    text = F.when(F.col("gone").isNotNull(), F.array_join("left", "\n")).otherwise(F.col("row.text"))
    removed = F.when(F.col("gone").isNotNull(), F.size("lines") - F.size("left")).otherwise(0).cast("long")
    kept = [c for c in unpacked(docs, text=text)]
    return rows.select(*[c for c, name in zip(kept, docs.columns) if name != "removed_lines"], removed.alias("removed_lines"))
