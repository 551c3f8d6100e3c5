"""Harmonic packing of documents into token sequences of fixed length.

A class ``k`` of piece lengths fills a sequence with exactly ``k`` pieces.
Documents are cut so that each piece nearly equals the capacity ``length // k``
of its class; every worker fills the sequences of each class by itself.  What
is left in open sequences, at most one for each class and task, is joined and
cut anew for a few dozen tasks at a time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from escalade.llm.encoding import encoder
from escalade.llm.stored import stored

SCHEMA = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()),
                    ("ids", pa.binary()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("task", pa.int64())])
DDL = "doc_id long, start long, length long, doc_tokens long, ids binary, sequence_id long, offset long, task long"


def piece_lengths(tokens: int, length: int) -> list[tuple[int, int]]:
    """Cut a document into pieces: ``(piece length, its class)``.

    Whole sequences come first.  The rest goes into the class whose capacity
    it fills to 99 in 100, or that of small pieces; otherwise the next class
    takes a piece of its exact capacity and the remainder is cut again.
    """
    pieces = [(length, 1)] * (tokens // length)
    rest = tokens % length
    while rest:
        k = length // rest
        if rest * 32 <= length or (length // k - rest) * 100 <= length // k:
            pieces.append((rest, k))
            break
        pieces.append((length // (k + 1), k + 1))
        rest -= length // (k + 1)
    return pieces


def _pack_task(docs: DataFrame, tokenizer: str, length: int, end_id: int) -> DataFrame:
    def run(batches):
        task, encode = TaskContext.get().partitionId(), encoder(tokenizer).encode
        open_: dict[int, list[tuple]] = {}
        done, held, closed = [], 0, 0

        def rows(pieces, sequence):
            offset = 0
            for piece in pieces:
                yield (*piece, sequence, offset, task)
                offset += piece[2]

        def batch_of(rows):
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), SCHEMA)], schema=SCHEMA)

        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                ids, bounds = encode(part.column(1).to_pylist())
                for doc_id, a, b in zip(part.column(0).to_pylist(), bounds[:-1], bounds[1:]):
                    data, start = np.append(ids[a:b], np.uint32(end_id)).astype("<u4").tobytes(), 0
                    for n, k in piece_lengths(len(data) // 4, length):
                        mine = open_.setdefault(k, [])
                        mine.append((doc_id, start, n, len(data) // 4, data[4 * start:4 * (start + n)]))
                        start += n
                        if len(mine) == k:
                            done.extend(rows(open_.pop(k), (task << 32 | closed) << 1))
                            closed, held = closed + 1, held + length
                    if held > 1 << 19:
                        yield batch_of(done)
                        done, held = [], 0
        done.extend((*piece, None, None, task) for pieces in open_.values() for piece in pieces)
        if done:
            yield batch_of(done)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, DDL)


def _pack_rest(rest: DataFrame, length: int, tasks: int) -> DataFrame:
    """Join what up to ``tasks`` tasks left open and cut it into sequences."""

    def run(key, table):
        out, filled = [], 0
        for row in table.sort_by([("task", "ascending"), ("doc_id", "ascending"), ("start", "ascending")]).to_pylist():
            at = 0
            while at < row["length"]:
                n = min(row["length"] - at, length - filled % length)
                out.append(row | {"start": row["start"] + at, "length": n, "ids": row["ids"][4 * at:4 * (at + n)],
                                  "sequence_id": (key[0].as_py() << 32 | filled // length) << 1 | 1, "offset": filled % length})
                at, filled = at + n, filled + n
        return pa.Table.from_pylist([{k: v for k, v in row.items() if k != "set"} for row in out], SCHEMA)

    return rest.withColumn("set", F.floor(F.col("task") / tasks)).groupBy("set").applyInArrow(run, DDL)


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1, tasks: int = 32) -> DataFrame:
    """Pack every document, with ``end_id`` after its text, into sequences of at most ``length`` ids.

    Reads ``doc_id`` and ``text`` (null counts as empty) and returns one row
    per piece: ``doc_id, start, length, doc_tokens, ids, sequence_id, offset``.
    ``start`` is the piece's place in its document, ``offset`` that in its
    sequence, without gaps from 0; ``ids`` are little-endian unsigned 32-bit
    integers.  Rows that repeat a doc_id are packed as documents of their own.
    """
    pieces = stored(_pack_task(docs, tokenizer, length, end_id), "pieces")
    rest = _pack_rest(pieces.where("sequence_id is null"), length, tasks)
    return pieces.where("sequence_id is not null").union(rest).drop("task")
