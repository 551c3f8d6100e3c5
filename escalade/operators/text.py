"""Text features per ticket: documents, lexicon sentiment and hashed embeddings.

A ticket's document is its normalised event texts in ``event_id`` order.
Sentiment and embeddings are computed from the per-event texts without
building the document: embeddings are token counts summed per ticket, and
sentiment is a mean over polar words whose only cross-event dependency - the
one or two tokens before a word - is met when neighbouring events are joined,
first within blocks of ``event_id``, then across them.  A ticket with a large
share of all events is therefore split over many tasks.
"""

from __future__ import annotations

import hashlib
import re
import sys
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DoubleType, FloatType, StructField, StructType

from escalade.functions.text import leaves_text, normalize_text, readable_text

# Tasks receive this module's functions by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EMBEDDING_DIM = 384
# Event ids per block; a ticket's events of one block are read in one task,
# so this bounds what one task reads of a busy ticket.
EVENT_BLOCK = 1 << 20
# Largest lexicon inlined into the expressions as a map.
MAX_LEXICON_WORDS = 200_000


def _described(events: DataFrame) -> DataFrame:
    """Events with a ticket and a description that leaves some text."""
    return events.select("event_id", "ticket_id", "event_description").where(F.col("ticket_id").isNotNull() & leaves_text("event_description"))


def event_texts(events: DataFrame) -> DataFrame:
    """Normalised, non-empty texts: one row per ``event_id`` with a ticket and a description."""
    return _described(events).dropDuplicates(["event_id"]).select(
        "ticket_id", "event_id", normalize_text("event_description").alias("text"))


def _ordered_join(items: Column, sep: str = " ") -> Column:
    """Join ``text`` of a collected ``(event_id, text)`` list in event order."""
    return F.array_join(F.transform(F.array_sort(items), lambda x: x["text"]), sep)


def ticket_documents(events: DataFrame, block: int = EVENT_BLOCK) -> DataFrame:
    """One document per ticket: its normalised texts in ``event_id`` order, joined by a space.

    Texts are first joined within (ticket, event block) and the block pieces
    then joined per ticket, so ordering a busy ticket's events is shared out.
    """
    texts = event_texts(events).withColumn("blk", F.floor(F.col("event_id") / block))
    pieces = texts.groupBy("ticket_id", "blk").agg(
        F.min("event_id").alias("event_id"),
        _ordered_join(F.collect_list(F.struct("event_id", "text"))).alias("text"))
    return pieces.groupBy("ticket_id").agg(
        _ordered_join(F.collect_list(F.struct("event_id", "text"))).alias("document"))


def _lexicon_rows(lexicon: DataFrame) -> list:
    """The words of a lexicon of checked size."""
    rows = lexicon.select("word", "polarity", "intensity", "is_negation").limit(MAX_LEXICON_WORDS + 1).collect()
    if len(rows) > MAX_LEXICON_WORDS:
        raise ValueError(f"lexicon larger than {MAX_LEXICON_WORDS} words")
    return rows


def without_neutral_words(text: Column, lexicon: DataFrame) -> Column:
    """A shorter text with the same sentiment: words outside the lexicon become ``x``, three and more in a row two.

    Sentiment looks back at most two words, so longer runs of other words don't matter.
    """
    known = F.array(*[F.lit(r.word.lower()) for r in _lexicon_rows(lexicon)]).cast("array<string>")
    words = F.transform(F.regexp_extract_all(text, F.lit("[a-z]+"), 0), lambda w: F.when(F.array_contains(known, w), w).otherwise("x"))
    return F.regexp_replace(F.array_join(words, " "), r"\bx( x){2,}\b", "x x")


def ticket_sentiment(events: DataFrame, lexicon: DataFrame, block: int = EVENT_BLOCK) -> DataFrame:
    """Lexicon sentiment per ticket document, in [-1, 1].

    Tokens are runs of ASCII letters.  A polar word is scaled by the
    intensity of an intensifier just before it, and by -0.5 when the token
    before it (or before its intensifier) is a negation; each value is
    clipped to [-1, 1] and the ticket's score is their mean (0 with none).
    """
    # Copies of an event are left out later, among its ticket's events: the words kept of a text are shorter than it.
    return sentiment_of_texts(_described(events).select("ticket_id", "event_id", readable_text("event_description").alias("text")), lexicon, block=block)


#: What each byte of a text is to its words: a small letter, a space between words, or 0 if the letters around it belong together.
CHARS = np.zeros(256, np.uint8)
CHARS[list(b"0123456789.,!? \t\n\v\f\r") + list(range(128, 256))] = ord(" ")
for _letters in (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"):
    CHARS[list(_letters)] = list(_letters.lower())


class _Sentiment:
    """Sentiment of texts that are read piece by piece.

    A piece is ``head, tail, total, n``: its first two words, its last two, and
    sum and number of the values of polar words from its third word on.  Those
    have all the words before them that they need; the first two get theirs
    when the piece is joined to the one before.  Words outside the lexicon are
    written ``-``.
    """

    def __init__(self, lexicon: DataFrame):
        rows = [(r.word.lower(), r) for r in _lexicon_rows(lexicon)]
        self.polarity = {w: float(r.polarity) for w, r in rows if r.polarity is not None}
        self.intensity = {w: float(r.intensity) for w, r in rows if r.intensity is not None}
        self.negations = {w for w, r in rows if r.is_negation}
        self.known = list(dict.fromkeys(w for w, _ in rows))
        words = [*self.known, "-"]
        #: For each known word and ``-``: whether it is polar, its polarity, whether it intensifies, by how much, whether it negates.
        self.table = [np.array(x) for x in (
            [w in self.polarity for w in words], [self.polarity.get(w, 0.0) for w in words],
            [w in self.intensity for w in words], [self.intensity.get(w, 1.0) for w in words], [w in self.negations for w in words])]

    def values(self, words: list[str], start: int) -> tuple[float, int]:
        """Sum and number of the values of polar words from position ``start`` on."""
        total, n = 0.0, 0
        for i in [i for i in range(start, len(words)) if words[i] in self.polarity]:
            value = self.polarity[words[i]]
            boost = self.intensity.get(words[i - 1]) if i else None
            before = i - 1
            if boost is not None:
                value, before = value * boost, i - 2
            if before >= 0 and words[before] in self.negations:
                value *= -0.5
            total, n = total + min(max(value, -1.0), 1.0), n + 1
        return total, n

    def pieces(self, texts: pa.Array) -> list[pa.Array]:
        """Head, tail, total and n of each text, all texts being read at once."""
        texts = texts.cast(pa.large_string())
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        chars = CHARS[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]]
        kept = chars != 0
        ends = np.concatenate([[0], np.cumsum(kept)])[ends - ends[0]]
        chars = chars[kept]
        letter = chars != ord(" ")
        first = letter.copy()
        first[1:] &= ~letter[:-1]
        begins = ends[:-1][ends[:-1] < len(chars)]
        first[begins] = letter[begins]
        places = np.flatnonzero(first)
        letters = chars[letter]
        # Without anything between them, each word ends where the next one begins.
        limits = np.append((np.cumsum(letter) - 1)[places], len(letters))
        words = pa.LargeStringArray.from_buffers(len(places), pa.py_buffer(limits), pa.py_buffer(letters))
        codes = pc.fill_null(pc.index_in(words, pa.array(self.known, pa.large_string())), len(self.known)).to_numpy(zero_copy_only=False)

        ends = np.searchsorted(places, ends)
        start, end = ends[:-1], ends[1:]
        names = [*self.known, "-", ""]
        codes = np.append(codes, len(names) - 1)

        def two_words(at: np.ndarray) -> pa.Array:
            """The word at each place and the one after it, as far as the text has them."""
            one, two = (codes[np.where(place < end, place, -1)].astype(np.int64) for place in (at, at + 1))
            pairs, which = np.unique(one * len(names) + two, return_inverse=True)
            return pa.array([f"{names[p // len(names)]} {names[p % len(names)]}".strip() for p in pairs.tolist()], pa.string()).take(pa.array(which))

        head, tail = two_words(start), two_words(np.maximum(end - 2, start))

        row = np.repeat(np.arange(len(texts)), end - start)
        polar, value, boosts, boost, negates = self.table
        at = np.flatnonzero(polar[codes[:-1]] & (np.arange(len(row)) >= start[row] + 2))
        boosted = boosts[codes[at - 1]]
        values = np.where(boosted, value[codes[at]] * boost[codes[at - 1]], value[codes[at]])
        values = np.clip(np.where(negates[codes[at - 1 - boosted]], values * -0.5, values), -1.0, 1.0)
        total, n = np.bincount(row[at], values, len(texts)), np.bincount(row[at], minlength=len(texts))
        return [head, tail, pa.array(total, pa.float64()), pa.array(n, pa.int64())]

    def joined(self, a: tuple[str, str, float, int], b: tuple[str, str, float, int]) -> tuple[str, str, float, int]:
        """The piece that ``a`` and then ``b`` make."""
        if not a[0] or not b[0]:
            return b if b[0] else a
        # Two words outside the lexicon are the usual beginning.
        total, n = (0.0, 0) if b[0] == "- -" else self.values(a[1].split() + b[0].split(), 2)
        head = a[0] if " " in a[0] else f"{a[0]} {b[0].split()[0]}"
        tail = b[1] if " " in b[1] else f"{a[1].split()[-1]} {b[1]}"
        return head, tail, a[2] + b[2] + total, a[3] + b[3] + n

    def mean(self, piece: tuple[str, str, float, int]) -> float:
        total, n = self.values(piece[0].split(), 0)
        return (piece[2] + total) / (piece[3] + n) if piece[3] + n else 0.0


PIECE = ["head", "tail", "total", "n"]


def _join_pieces(pieces: DataFrame, keys: list[str], order: str, sentiment: _Sentiment) -> DataFrame:
    """One piece for all rows of the same ``keys``, joined by ``order``; rows alike in both are copies."""
    def run(batches):
        now, place, piece = None, None, None
        for batch in batches:
            out = []
            columns = [_listed(batch.column(c)) for c in (order, *PIECE)]
            for key, at, *new in zip(zip(*(_listed(batch.column(k)) for k in keys)), *columns):
                if key != now:
                    if now is not None:
                        out.append((*now, *piece))
                    now, piece = key, tuple(new)
                elif at != place:
                    piece = sentiment.joined(piece, tuple(new))
                place = at
            yield _batch(out, types)
        if now is not None:
            yield _batch([(*now, *piece)], types)

    rows = pieces.select(*keys, order, *PIECE)
    schema = rows.select(*keys, *PIECE).schema
    types = to_arrow_schema(schema)
    return rows.repartition(*keys).sortWithinPartitions(*keys, order).mapInArrow(run, schema)


def _listed(column: pa.Array) -> list:
    """The values of a column, each distinct text being made once."""
    if column.null_count:
        return column.to_pylist()
    if pa.types.is_string(column.type):
        coded = column.dictionary_encode()
        texts = coded.dictionary.to_pylist()
        return [texts[i] for i in coded.indices.to_numpy()]
    return column.to_numpy(zero_copy_only=False).tolist()


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], names=schema.names)


def sentiment_of_texts(texts: DataFrame, lexicon: DataFrame, keys: tuple[str, ...] = ("ticket_id",),
                       block: int = EVENT_BLOCK, spread: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """``sentiment`` of the document that the texts of each ``keys`` form in ``event_id`` order.

    Reads ``keys``, ``event_id`` and ``text``, as ``readable_text`` gives it.  Texts are joined
    within blocks of ``event_id`` first, then the blocks.  ``spread`` puts a
    text into several documents: it gets the rows once their texts are read and
    adds the ``keys`` that ``texts`` lacks.
    """
    sentiment = _Sentiment(lexicon)

    def read(batches):
        for batch in batches:
            yield pa.record_batch([*batch.columns[:-1], *sentiment.pieces(batch.column("text"))], names=[*batch.schema.names[:-1], *PIECE])

    def means(batches):
        for batch in batches:
            found = [sentiment.mean(piece) for piece in zip(*(_listed(batch.column(c)) for c in PIECE))]
            yield pa.record_batch([*batch.columns[:len(keys)], pa.array(found, pa.float64())], names=[*keys, "sentiment"])

    parts = StructType.fromDDL("head string, tail string, total double, n long")
    rows = texts.select(*[c for c in texts.columns if c != "text"], F.floor(F.col("event_id") / block).alias("blk"), "text")
    pieces = rows.mapInArrow(read, StructType([*rows.schema.fields[:-1], *parts.fields]))
    if spread is not None:
        pieces = spread(pieces)
    blocks = _join_pieces(pieces, [*keys, "blk"], "event_id", sentiment)
    whole = _join_pieces(blocks, [*keys], "blk", sentiment)
    return whole.mapInArrow(means, StructType([*whole.schema.fields[:len(keys)], StructField("sentiment", DoubleType())]))


@lru_cache(1 << 17)
def token_bucket(token: str, dim: int = EMBEDDING_DIM) -> int:
    """Bucket of a token: first 8 hex digits of its MD5 as an unsigned integer, modulo ``dim``."""
    return int(hashlib.md5(token.encode()).hexdigest()[:8], 16) % dim


def token_counts(events: DataFrame, dim: int = EMBEDDING_DIM) -> DataFrame:
    """``ticket_id, counts`` of each ticket document: items ``n * dim + bucket`` for ``n`` tokens in a bucket.

    Copies of an event are dropped once its text is down to a few bytes for
    each token.  Tokens are then counted by ticket within each batch of events, so a
    busy ticket has few items; a bucket may have several.
    """
    kind, stored = (np.int16, "short") if dim <= 1 << 15 else (np.int64, "long")

    def read(batches):
        for batch in batches:
            found = [[token_bucket(t, dim) for t in re.findall("[a-z0-9]+", text)] for text in batch.column("text").to_pylist()]
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            buckets = pa.ListArray.from_arrays(ends, np.fromiter(chain.from_iterable(found), kind, ends[-1]))
            yield pa.record_batch([*batch.columns[:-1], buckets], names=[*batch.schema.names[:-1], "buckets"])

    def count(batches):
        for batch in batches:
            tickets, place = np.unique(batch.column("ticket_id").to_numpy(), return_inverse=True)
            found = batch.column("buckets")
            rows = np.repeat(place, found.value_lengths().to_numpy())
            cells, n = np.unique(rows * dim + found.flatten().to_numpy(), return_counts=True)
            ends = np.searchsorted(cells, np.arange(len(tickets) + 1) * dim).astype(np.int32)
            yield pa.record_batch([pa.array(tickets), pa.ListArray.from_arrays(ends, n * dim + cells % dim)], names=["ticket_id", "counts"])

    texts = _described(events).select("event_id", "ticket_id", normalize_text("event_description").alias("text"))
    found = texts.mapInArrow(read, f"event_id long, ticket_id long, buckets array<{stored}>").dropDuplicates(["event_id"])
    found = found.select("ticket_id", "buckets").mapInArrow(count, "ticket_id long, counts array<long>")
    return found.groupBy("ticket_id").agg(F.flatten(F.collect_list("counts")).alias("counts"))


def unit_vectors(df: DataFrame, dim: int = EMBEDDING_DIM) -> DataFrame:
    """``df`` with ``embedding``, a vector of length 1 or all zeros, in place of its last column ``counts``; rows keep their order."""
    def run(batches):
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                counts = batch.column("counts")
                items = counts.flatten().to_numpy()
                rows = np.repeat(np.arange(len(counts)), counts.value_lengths().to_numpy())
                v = np.bincount(rows * dim + items % dim, items // dim, len(counts) * dim).reshape(-1, dim)
                norm = np.sqrt((v * v).sum(axis=1, keepdims=True))
                v = (v / np.where(norm > 0, norm, 1)).astype(np.float32)
                vectors = pa.ListArray.from_arrays(np.arange(len(counts) + 1, dtype=np.int32) * dim, v.ravel())
                yield pa.record_batch([*batch.columns[:-1], vectors], names=[*batch.schema.names[:-1], "embedding"])

    return df.mapInArrow(run, StructType([*df.schema.fields[:-1], StructField("embedding", ArrayType(FloatType()))]))


def embed_documents(events: DataFrame, dim: int = EMBEDDING_DIM) -> DataFrame:
    """Unit-length hashed term-count vector per ticket document.

    Tokens are runs of ASCII letters or digits.  This is an offline stand-in
    for a sentence encoder and carries no semantics; ``embed_with`` takes a
    real encoder.  A document without tokens gives zeros.
    """
    return unit_vectors(token_counts(events, dim), dim)


def embed_with(documents: DataFrame, encoder, dim: int, batch_size: int = 1000) -> DataFrame:
    """Embed ``document`` with a caller-supplied batch encoder (texts -> dim-wide array).

    The encoder is loaded once per Python worker and fed Arrow batches.
    """
    from pyspark.ml.functions import predict_batch_udf
    from pyspark.sql.types import ArrayType, FloatType

    embed = predict_batch_udf(encoder, return_type=ArrayType(FloatType()), batch_size=batch_size)
    return documents.select("ticket_id", embed("document").alias("embedding"))


def features_text(events: DataFrame, lexicon: DataFrame, block: int = EVENT_BLOCK) -> DataFrame:
    """Sentiment and embedding per ticket with usable text, in ticket order within partitions; empty when no ticket has text."""
    rows = ticket_sentiment(events, lexicon, block).join(token_counts(events), "ticket_id")
    # Sorted while the rows are short.
    return unit_vectors(rows.select("ticket_id", "sentiment", "counts").sortWithinPartitions("ticket_id"))


def widen_embedding(df: DataFrame, dim: int = EMBEDDING_DIM) -> DataFrame:
    """Spread ``embedding`` over columns ``emb_0`` .. ``emb_<dim-1>`` for export."""
    return df.select(*[c for c in df.columns if c != "embedding"],
                     *[F.col("embedding")[i].alias(f"emb_{i}") for i in range(dim)])
