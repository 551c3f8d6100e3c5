"""Token-id files that can be read document by document.

A file is a row of independent zstandard frames, one for each document, in
ascending doc_id order.  A skippable frame then lists the doc_ids, and a
second one is the seek table of the public zstandard seekable format: sizes
and the low 32 bits of the XXH64 of every frame.  Any zstandard decoder reads
the whole file; :func:`read_documents` reads only the frames it is asked for.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from escalade.llm.encoding import encoder
from escalade.llm.stored import stored

# Fixed by the zstandard seekable format.
SKIPPABLE, SEEK_TABLE, SEEK_MAGIC, WITH_CHECKSUMS = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1, 0x80
NO_ID = -(1 << 63)


def _file_system(path: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(path)


class TokenFileWriter:
    """Writes one file; it appears under its name only when it is whole."""

    def __init__(self, path: str, width: int, level: int = 1):
        import zstandard

        self.fs, self.path = _file_system(path)
        self.fs.create_dir(self.path.rpartition("/")[0], recursive=True)
        self.part = f"{self.path}.{uuid.uuid4().hex}"
        self.out = self.fs.open_output_stream(self.part)
        self.compress = zstandard.ZstdCompressor(level=level, write_checksum=True).compress
        self.width, self.doc_ids, self.seek = width, [], []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        import xxhash

        data = ids.astype(f"<u{self.width}").tobytes()
        frame = self.compress(data)
        self.out.write(frame)
        self.doc_ids.append(NO_ID if doc_id is None else doc_id)
        self.seek.append((len(frame), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))

    def close(self) -> None:
        index = struct.pack("<I", self.width) + np.array(self.doc_ids, "<i8").tobytes()
        self.out.write(struct.pack("<II", SKIPPABLE, len(index)) + index)
        self.seek.append((8 + len(index), 0, 0))
        table = np.array(self.seek, "<u4").tobytes() + struct.pack("<IBI", len(self.seek), WITH_CHECKSUMS, SEEK_MAGIC)
        self.out.write(struct.pack("<II", SEEK_TABLE, len(table)) + table)
        self.out.close()
        self.fs.move(self.part, self.path)


def read_documents(path: str, wanted: Iterable[int] | None = None) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """``doc_id, position of its first id in the file, ids`` of the wanted documents, or of all.

    Only the frames of wanted documents are read and decompressed; a frame
    whose checksum differs raises ``ValueError``.
    """
    import xxhash
    import zstandard

    fs, name = _file_system(path)
    with fs.open_input_file(name) as file:
        end = file.size()
        frames, flags, magic = struct.unpack("<IBI", file.read_at(9, end - 9))
        if magic != SEEK_MAGIC or flags != WITH_CHECKSUMS:
            raise ValueError(f"{path} has no seek table")
        seek = np.frombuffer(file.read_at(12 * frames, end - 9 - 12 * frames), "<u4").reshape(-1, 3).astype(np.int64)
        at = np.concatenate([[0], np.cumsum(seek[:, 0])])
        index = file.read_at(int(seek[-1, 0]), int(at[-2]))[8:]
        (width,) = struct.unpack("<I", index[:4])
        doc_ids = np.frombuffer(index, "<i8", offset=4)
        first = np.concatenate([[0], np.cumsum(seek[:, 1] // width)])
        rows = np.arange(len(doc_ids)) if wanted is None else np.flatnonzero(np.isin(doc_ids, list(wanted)))
        unpack = zstandard.ZstdDecompressor().decompress
        for run in np.split(rows, np.flatnonzero((np.diff(rows) != 1) | (at[rows[1:]] // (1 << 22) != at[rows[:-1]] // (1 << 22))) + 1):
            if not len(run):
                continue
            base = int(at[run[0]])
            data = file.read_at(int(at[run[-1] + 1]) - base, base)  # neighbours in one read of about 4 MB
            for i in run:
                raw = unpack(data[at[i] - base:at[i + 1] - base]) if seek[i, 1] else b""
                if xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF != seek[i, 2]:
                    raise ValueError(f"{path}: frame {i} is damaged")
                yield (None if doc_ids[i] == NO_ID else int(doc_ids[i])), int(first[i]), np.frombuffer(raw, f"<u{width}")


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0) -> DataFrame:
    """Encode every text, append ``end_id`` and write one file per partition of the doc_id range.

    Null texts count as empty; rows without a doc_id come first, and rows that
    repeat one follow each other.  Returns ``part, path, documents, tokens``,
    one row per file.  A file of a failed or repeated task is not in it.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    rows = rows.repartitionByRange("doc_id", "text_key").sortWithinPartitions("doc_id", "text_key")

    def run(batches):
        part, out, tokens = TaskContext.get().partitionId(), None, 0
        encode = encoder(tokenizer)
        width = 2 if encode.tokenizer.get_vocab_size() <= 1 << 16 and end_id < 1 << 16 else 4
        path = f"{folder}/{part:06d}-{uuid.uuid4().hex[:8]}.tokens.zst"
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                piece = batch.slice(at, 1000)
                ids, bounds = encode.encode(piece.column(2).to_pylist())
                out = out or TokenFileWriter(path, width)
                for doc_id, a, b in zip(piece.column(0).to_pylist(), bounds[:-1], bounds[1:]):
                    out.add(doc_id, np.append(ids[a:b], np.uint32(end_id)))
                tokens += len(ids) + piece.num_rows
        if out:
            out.close()
            yield pa.RecordBatch.from_pydict({"part": [part], "path": [path], "documents": [len(out.doc_ids)], "tokens": [tokens]})

    return stored(rows.mapInArrow(run, "part long, path string, documents long, tokens long"), "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document in the files that :func:`write_token_files` lists.

    ``start`` counts the ids of all documents before it over all files;
    ``ids`` holds them as little-endian unsigned 32-bit integers.
    """
    before = F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    listed = files.select("part", "path", F.coalesce(before, F.lit(0)).alias("first"))  # one row per file

    def run(batches):
        for batch in batches:
            for path, first in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                rows, held = [], 0
                for doc_id, start, ids in read_documents(path):
                    rows.append({"doc_id": doc_id, "start": first + start, "n_tokens": len(ids), "ids": ids.astype("<u4").tobytes()})
                    held += len(ids)
                    if held > 1 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])
    return listed.repartition(max(1, files.count()), "part").mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")
