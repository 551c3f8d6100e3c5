"""Which token ids of two tokenizers stand for each other, counted over all documents.

Both tokenizers cut the same bytes.  The places where tokens of both end
divide a text into groups, and every token of a group is linked with every
token that the other tokenizer has there.  Documents come in blocks; for each
pair of ids a block keeps a compressed bitmap of the documents that link it,
with further bitmaps, the planes, for how often they do.  Bitmaps of different
blocks never overlap, so their bits are counted without merging them.
"""

from __future__ import annotations

import functools
import hashlib
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from escalade.llm.encoding import Codes, TextEncoder, byte_ends, in_calls, independent_parts, most_used, spread
from escalade.llm.stored import stored

#: Documents of a block, as many as 64 words of 64 bits hold, and the characters that it is closed at.
BLOCK, BLOCK_CHARS = 4096, 16_000_000
SCHEMA = pa.schema([
    ("block", pa.int64()), ("place", pa.int32()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
    ("n_links", pa.int64()), ("groups_sha256", pa.string()), ("a", pa.int32()), ("b", pa.int32()), ("at", pa.list_(pa.int16())), ("bits", pa.list_(pa.int64()))])
DDL = ("block long, place int, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
       "a int, b int, at array<short>, bits array<long>")


class PieceEncoder:
    """A sentencepiece tokenizer that puts a space before each text, on parts that can be encoded apart."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.bytes_of = [bytes([int(p[1:-1], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.sizes = np.array([len(x) for x in self.bytes_of], np.int64)
        #: No piece spans a line feed or the beginning of a word, so none is lost where texts are cut there.
        self.by_word = not any("\n" in p or "▁" in p.lstrip("▁") for p in pieces)

    def _calls(self, calls: list[str]) -> list[list[int] | None]:
        """Ids of each text, which begins with a space or line feed; None where they don't spell it."""
        found = self.model.encode([c[1:] if c[0] == " " else c for c in calls], num_threads=1)
        found = [ids if c[0] == " " else ids[1:] for c, ids in zip(calls, found)]
        return [ids if b"".join(map(self.bytes_of.__getitem__, ids)) == c.encode() else None for c, ids in zip(calls, found)]

    def ids_of(self, texts: list[str], alone: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts that their ids spell, in a row, and which texts those are."""
        good, ids, at = np.ones(len(texts), bool), [], 0
        calls = in_calls(texts, alone)
        for call, found in zip(calls, self._calls(calls)):
            end, chars = at, 0
            while chars < len(call):
                chars, end = chars + len(texts[end]), end + 1
            if found is None:  # one text at least is not spelt by its ids
                each = self._calls(texts[at:end])
                good[at:end] = [x is not None for x in each]
                found = [i for x in each for i in x or ()]
            ids.append(np.array(found, np.int64))
            at = end
        return np.concatenate(ids) if ids else np.zeros(0, np.int64), good


class PairEncoder:
    """Token groups of texts under two tokenizers; those of each distinct word are found once."""

    def __init__(self, byte_path: str, piece_path: str, keep: int = 300_000):
        self.a, self.b, self.keep = TextEncoder(byte_path), PieceEncoder(piece_path), keep
        if not self.a.by_word:
            raise ValueError(f"{byte_path} is no byte-level tokenizer")
        self.digits = np.zeros((max(len(self.a.bytes_of), len(self.b.sizes)), 8), np.uint8)
        self.width = np.array([len(str(i)) for i in range(len(self.digits))])
        for i, row in enumerate(self.digits):
            row[:self.width[i]] = list(str(i).encode())
        self.codes, self.used = Codes(), np.zeros(0, np.int64)
        #: By word: tokens, groups and links; whether its ids spell it; its groups as text; where its linked pairs are.
        self.counts, self.good, self.spelt = np.zeros((0, 4), np.int64), np.zeros(0, bool), []
        self.start, self.size = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.pair, self.times = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _forget(self) -> None:
        self.codes, stay = most_used(self.codes, self.used)
        at, self.size = spread(self.start[stay], self.size[stay]), self.size[stay]
        self.pair, self.times, self.start = self.pair[at], self.times[at], np.cumsum(self.size) - self.size
        self.used, self.counts, self.good = self.used[stay] // 2, self.counts[stay], self.good[stay]
        self.spelt = [self.spelt[i] for i in stay.tolist()]

    def _learn(self) -> None:
        texts, alone = self.codes.take_new()
        b, good = self.b.ids_of(texts, alone)
        kept = [t for t, ok in zip(texts, good) if ok]
        a, n_a = self.a.ids_of(kept, alone[good])
        a, text_ends = a.astype(np.int64), byte_ends(kept)
        ends_a, ends_b = np.cumsum(self.a.bytes_of[a]), np.cumsum(self.b.sizes[b])
        common = np.intersect1d(ends_a, ends_b, assume_unique=True)
        in_a, in_b = np.searchsorted(common, ends_a), np.searchsorted(common, ends_b)
        n, m = np.bincount(in_a, minlength=len(common)), np.bincount(in_b, minlength=len(common))
        last = np.searchsorted(common, text_ends, "right")
        counts = np.zeros((len(texts), 4), np.int64)
        links = np.concatenate([[0], np.cumsum(n * m)])[last]
        counts[good] = np.stack([n_a, np.diff(np.searchsorted(ends_b, text_ends, "right"), prepend=0), np.diff(last, prepend=0), np.diff(links, prepend=0)], 1)

        # Ids of a group as text: those of the first tokenizer, a bar, those of the second, a semicolon.
        at_a, at_b = np.arange(len(a)) + (np.cumsum(m) - m)[in_a], np.arange(len(b)) + np.cumsum(n)[in_b]
        ids, after = np.zeros(len(a) + len(b), np.int64), np.full(len(a) + len(b), ord(","), np.uint8)
        ids[at_a], ids[at_b] = a, b
        after[np.cumsum(n) + np.cumsum(m) - m - 1] = ord("|")
        after[np.cumsum(n) + np.cumsum(m) - 1] = ord(";")
        chars, width = self.digits[ids], self.width[ids]
        chars[np.arange(len(ids)), width] = after
        flat = chars[np.arange(chars.shape[1]) <= width[:, None]].tobytes()
        tokens = np.cumsum(counts[:, 0] + counts[:, 1])
        cut = np.concatenate([[0], np.cumsum(width + 1)])[np.concatenate([[0], tokens])].tolist()
        self.spelt += [flat[x:y - 1] if y > x else b"" for x, y in zip(cut[:-1], cut[1:])]

        # Distinct ids of each group, then every combination with how often it is linked there.
        of_a, times_a = np.unique(in_a * len(self.digits) + a, return_counts=True)
        of_b, times_b = np.unique(in_b * len(self.digits) + b, return_counts=True)
        group, distinct = of_a // len(self.digits), np.bincount(of_b // len(self.digits), minlength=len(common))
        other = spread((np.cumsum(distinct) - distinct)[group], distinct[group])
        mine = np.repeat(np.arange(len(of_a)), distinct[group])
        size = np.zeros(len(texts), np.int64)
        size[good] = np.bincount(np.searchsorted(last, group[mine], "right"), minlength=len(kept))
        self.start = np.concatenate([self.start, len(self.pair) + np.cumsum(size) - size])
        self.size = np.concatenate([self.size, size])
        self.pair = np.concatenate([self.pair, of_a[mine] % len(self.digits) << 32 | of_b[other] % len(self.digits)])
        self.times = np.concatenate([self.times, times_a[mine] * times_b[other]])
        self.counts, self.good = np.concatenate([self.counts, counts]), np.concatenate([self.good, good])

    def groups(self, texts: list[str | None]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Token, group and link counts and the digest of each text, then ``pair, text, times`` of the linked pairs.

        A text that the ids of one tokenizer don't spell has no tokens.
        """
        if len(self.codes) > self.keep:
            self._forget()
        code, found, words = self.codes.__getitem__, [], []
        for text in texts:
            if text and self.b.by_word:
                parts = list(map(code, independent_parts(" " + text)))
            else:
                parts = [code((" " + text,))] if text else []
            found.append(parts)
            words.append(len(parts))
        if self.codes.new:
            self._learn()
        flat = np.array(list(chain.from_iterable(found)), np.int64)
        self.used = np.bincount(flat, minlength=len(self.codes)) + np.pad(self.used, (0, len(self.codes) - len(self.used)))
        text = np.repeat(np.arange(len(texts)), words)
        bad = np.bincount(text[~self.good[flat]], minlength=len(texts)) > 0
        flat, text = flat[~bad[text]], text[~bad[text]]
        counts = np.stack([np.bincount(text, self.counts[flat, k], len(texts)) for k in range(4)], 1).astype(np.int64)
        digests = ["" if no or not parts else hashlib.sha256(b";".join([self.spelt[c] for c in parts])).hexdigest() for no, parts in zip(bad, found)]
        word, turns = np.unique(text * len(self.codes) + flat, return_counts=True)
        text, word = np.divmod(word, len(self.codes) or 1)
        at, size = spread(self.start[word], self.size[word]), self.size[word]
        return counts, digests, self.pair[at], np.repeat(text, size), self.times[at] * np.repeat(turns, size)


@functools.lru_cache(maxsize=1)
def pair_encoder(byte_path: str, piece_path: str) -> PairEncoder:
    """The encoder of this worker process, shared by its tasks."""
    return PairEncoder(byte_path, piece_path)


def summed(pair: np.ndarray, text: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One entry for each pair and text, in this order."""
    order = np.lexsort((text, pair))
    pair, text, times = pair[order], text[order], times[order]
    first = np.flatnonzero(np.diff(pair, prepend=-1).astype(bool) | np.diff(text, prepend=-1).astype(bool))
    return pair[first], text[first], np.add.reduceat(times, first) if len(first) else times


def bitmaps(pair: np.ndarray, text: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``pairs, words of each, their places, their bits`` of sorted entries.

    Place ``64 * plane + word`` holds 64 texts.  Plane 0 has the texts that
    link the pair, plane ``k`` those where bit ``k - 1`` of the further links is set.
    """
    pairs, number = np.unique(pair, return_inverse=True)
    owner, at, bits = [], [], []
    for plane in range(int(times.max()).bit_length() + 1 if len(times) else 0):
        here = np.flatnonzero((times - 1 >> plane - 1) & 1) if plane else np.arange(len(times))
        place = number[here] << 6 | text[here] >> 6
        first = np.flatnonzero(np.diff(place, prepend=-1))
        if len(first):
            owner.append(place[first] >> 6)
            at.append(place[first] & 63 | plane << 6)
            bits.append(np.bitwise_or.reduceat(np.uint64(1) << (text[here] & 63).astype(np.uint64), first))
    if not owner:
        return pairs, *[np.zeros(0, np.int64)] * 3
    owner = np.concatenate(owner)
    order = np.argsort(owner, kind="stable")
    return pairs, np.bincount(owner, minlength=len(pairs)), np.concatenate(at)[order], np.concatenate(bits)[order].view(np.int64)


def _rows(n: int, **columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns and not isinstance(columns[f.name], pa.Array)
                                       else columns.get(f.name, pa.nulls(n, f.type)) for f in SCHEMA], schema=SCHEMA)


def _encode_blocks(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """A row for each document, with its place in its block, and one for each pair of a block."""

    def run(batches):
        encode, task, closed = pair_encoder(byte_path, piece_path).groups, TaskContext.get().partitionId(), 0
        held, rows, chars = [], 0, 0

        def pairs_of_block():
            entries = [np.concatenate(x) for x in zip(*held)]
            order = np.lexsort((entries[1], entries[0]))
            pairs, size, at, bits = bitmaps(*[x[order] for x in entries])
            ends = np.concatenate([[0], np.cumsum(size)])
            for low in range(0, len(pairs), 50_000):
                high = min(len(pairs), low + 50_000)
                offsets, inside = pa.array(ends[low:high + 1] - ends[low], pa.int32()), slice(ends[low], ends[high])
                yield _rows(high - low, block=np.full(high - low, task << 32 | closed), a=pairs[low:high] >> 32, b=pairs[low:high] & 0xFFFFFFFF,
                            at=pa.ListArray.from_arrays(offsets, pa.array(at[inside].astype(np.int16))),
                            bits=pa.ListArray.from_arrays(offsets, pa.array(bits[inside])))

        for batch in batches:
            low = 0
            while low < batch.num_rows:
                part = batch.slice(low, min(512, BLOCK - rows))
                texts = part.column(1).to_pylist()
                counts, digests, *entries = encode(texts)
                pair, text, times = summed(*entries)
                held.append((pair, text + rows, times))
                yield _rows(len(texts), block=np.full(len(texts), task << 32 | closed), place=np.arange(rows, rows + len(texts)), doc_id=part.column(0),
                            n_a=counts[:, 0], n_b=counts[:, 1], n_groups=counts[:, 2], n_links=counts[:, 3], groups_sha256=digests)
                low, rows, chars = low + len(texts), rows + len(texts), chars + sum(len(t or "") for t in texts)
                if rows == BLOCK or chars > BLOCK_CHARS:
                    yield from pairs_of_block()
                    held, rows, chars, closed = [], 0, 0, closed + 1
        if held:
            yield from pairs_of_block()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, DDL)


def _score_block(linked: pa.Table, worth: pa.Table) -> pa.Table:
    """Add up, for each document of a block, what the pairs that it links are worth."""
    key, other = (t["a"].to_numpy().astype(np.int64) << 32 | t["b"].to_numpy() for t in (linked, worth))
    order = np.argsort(other)
    order = order[np.searchsorted(other[order], key)]
    count, best = worth["documents"].to_numpy()[order], worth["is_best"].to_numpy().astype(np.int64)[order]
    at, bits = (linked[c].combine_chunks() for c in ("at", "bits"))
    row = np.repeat(np.arange(len(linked)), np.diff(at.offsets.to_numpy()))
    at, bits = at.flatten().to_numpy(), bits.flatten().to_numpy()
    sums = np.zeros((2, BLOCK), np.int64)
    for low in range(0, len(at), 100_000):
        part = slice(low, low + 100_000)
        entry, bit = np.nonzero(np.unpackbits(bits[part].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        place = (at[part] & 63).astype(np.int64)[entry] << 6 | bit
        links = (1 << np.maximum((at[part] >> 6).astype(np.int64) - 1, 0))[entry]
        for k, worth in enumerate((count, best)):
            np.add.at(sums[k], place, links * worth[row[part][entry]])
    found = np.flatnonzero(sums[0])
    return pa.table({"block": pa.array(np.full(len(found), linked["block"][0].as_py())), "place": pa.array(found, pa.int32()),
                     "count_sum": sums[0][found], "n_best": sums[1][found]})


@dataclass(frozen=True)
class Alignment:
    """``pairs`` has ``a, b, documents, links, is_best``: in how many documents two ids are linked, how often, and
    whether no other id is linked with ``a`` in more documents.

    ``documents`` has a row for each document: ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum,
    groups_sha256``.  ``n_best`` counts its links that are best, ``count_sum`` adds up the ``documents`` of its links;
    the digest is that of ``a1,a2|b1;a3|b2`` with the ids of all its groups in order.
    """

    pairs: DataFrame
    documents: DataFrame


def align_tokenizers(docs: DataFrame, byte_path: str, piece_path: str) -> Alignment:
    """Align a byte-level BPE (``a``) with a sentencepiece model (``b``) over the whole texts of ``docs``.

    Reads ``doc_id`` and ``text``; a space is put before each text, as the
    sentencepiece model does.  Null and empty texts, and texts that the ids of
    one tokenizer don't spell back, have no tokens: their counts are 0 and the
    digest is empty.  Every row counts as a document, also one that repeats another.
    """
    rows = stored(_encode_blocks(docs, byte_path, piece_path), "alignment")
    linked = rows.where("a is not null").select("block", "a", "b", "at", "bits")

    def total(of):
        return F.sum(F.aggregate(F.zip_with("at", "bits", of), F.lit(0).cast("long"), lambda x, y: x + y))

    documents = total(lambda at, bits: F.when(at < 64, F.bit_count(bits)).otherwise(0).cast("long"))
    links = total(lambda at, bits: F.bit_count(bits) * F.when(at < 64, 1).otherwise(F.pow(F.lit(2), F.shiftright(at, 6) - 1)).cast("long"))
    pairs = linked.groupBy("a", "b").agg(documents.alias("documents"), links.alias("links"))
    of_id = Window.partitionBy("a")  # no larger than the other vocabulary
    pairs = stored(pairs.withColumn("is_best", F.col("documents") == F.max("documents").over(of_id)), "token-pairs")
    # The bitmaps go straight to their block; only the ids meet the counts.
    worth = linked.select("a", "b", "block").join(pairs.select("a", "b", "documents", "is_best"), ["a", "b"])
    worth = worth.toDF("a", "b", "block", "documents", "is_best")  # columns of its own beside those of ``linked``
    scores = linked.groupBy("block").cogroup(worth.groupBy("block")).applyInArrow(_score_block, "block long, place int, count_sum long, n_best long")
    found = rows.where("a is null").join(scores, ["block", "place"], "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")
    return Alignment(pairs, found)
