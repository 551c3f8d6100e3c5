"""64-bit hashes of words, shingles and lines, computed for whole Arrow text columns at once.

Words are runs of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; the letters A-Z count as a-z.  Memory follows the
number of words, not a multiple of the text: bytes are hashed in windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U64 = np.uint64
WINDOW = 1 << 18
BASE = 0x9E3779B97F4A7C15
MASK = (1 << 64) - 1


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = x ^ (x >> U64(30))
    x *= U64(0xBF58476D1CE4E5B9)
    x ^= x >> U64(27)
    x *= U64(0x94D049BB133111EB)
    x ^= x >> U64(31)
    return x


def constants(seed: int, n: int) -> np.ndarray:
    """``n`` fixed odd multipliers for a seed."""
    return mix64(np.arange(1, n + 1, dtype=U64) + U64(seed << 32)) | U64(1)


def _byte_values(fold_case: bool) -> np.ndarray:
    v = constants(1, 256)
    if fold_case:
        v[65:91] = v[97:123]
    return v


FOLDED, PLAIN = _byte_values(True), _byte_values(False)
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LINE_END = np.zeros(256, bool)
LINE_END[10] = True
_POWER = np.multiply.accumulate(np.concatenate([[U64(1)], np.full(WINDOW, BASE, U64)]))
_UNPOWER = np.multiply.accumulate(np.concatenate([[U64(1)], np.full(WINDOW, pow(BASE, -1, 1 << 64), U64)]))


def text_parts(texts: pa.Array, limit: int = 1 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``limit`` bytes: first row, end row, their bytes and the bounds of each text.

    A null text counts as an empty one.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    n = len(texts)
    if not n:
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, n + 1, texts.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + limit, "right")) - 1)
        yield row, end, data[bounds[row]:bounds[end]], bounds[row:end + 1] - bounds[row]
        row = end


def _hash_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Polynomial hash of each byte run; runs are sorted and do not overlap."""
    at = np.empty(2 * len(starts), np.int64)
    at[::2], at[1::2] = starts, ends
    sums = np.zeros(len(at), U64)
    scale = np.empty(len(starts), U64)
    carry, power, unpower = U64(0), 1, 1
    step, unstep = int(_POWER[WINDOW]), int(_UNPOWER[WINDOW])
    with np.errstate(over="ignore"):
        for base in range(0, len(data), WINDOW):
            part = values[data[base:base + WINDOW]]
            part *= _POWER[:len(part)]
            np.cumsum(part, out=part)
            if power != 1:
                part *= U64(power)
            part += carry
            # A sum belongs to the window that holds the last byte before its position.
            lo, hi = np.searchsorted(at, (base, base + len(part)), "right")
            sums[lo:hi] = part[at[lo:hi] - base - 1]
            lo, hi = np.searchsorted(starts, (base, base + len(part)), "left")
            scale[lo:hi] = _UNPOWER[starts[lo:hi] - base] * U64(unpower)
            carry = part[-1]
            power, unpower = power * step & MASK, unpower * unstep & MASK
        return mix64((sums[1::2] - sums[::2]) * scale)


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word, and for each text where its words begin and end among them."""
    inside = ~SPACE[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edge = bounds[1:-1]
    edge = edge[(edge > 0) & (edge < len(data))]
    starts[edge] = inside[edge]
    ends[edge - 1] = inside[edge - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return _hash_runs(data, starts, ends, FOLDED), np.searchsorted(starts, bounds)


def line_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end byte (line feed excluded) of each line, and the line bounds of each text.

    A text of ``k`` line feeds has ``k + 1`` lines; case and spaces matter.
    """
    feeds = np.flatnonzero(LINE_END[data])
    starts = np.sort(np.concatenate([bounds[:-1], feeds + 1]), kind="stable")
    ends = np.sort(np.concatenate([bounds[1:], feeds]), kind="stable")
    lines = np.arange(len(bounds)) + np.searchsorted(feeds, bounds)
    return _hash_runs(data, starts, ends, PLAIN), starts, ends, lines


def ngram_hashes(words: np.ndarray, bounds: np.ndarray, n: int) -> np.ndarray:
    """At each word the hash of the ``n`` words that begin there, of fewer where the text ends sooner."""
    out = np.zeros(len(words), U64)
    left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(words))
    with np.errstate(over="ignore"):
        for j, k in enumerate(constants(2, n)):
            if j == 0:
                out += words * k
            elif j < len(words):
                out[:-j] += np.where(left[:-j] > j, words[j:], U64(0)) * k
        return mix64(out)


def shingles(words: np.ndarray, bounds: np.ndarray, n: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``n``-word shingles and their bounds by text.

    A text of 1 to ``n - 1`` words has one shingle, its whole word sequence.
    """
    size = np.diff(bounds)
    grams = ngram_hashes(words, bounds, n)
    at = np.arange(len(words))
    keep = at <= np.repeat(np.maximum(bounds[1:] - n, bounds[:-1]), size)
    count = np.where(size > 0, np.maximum(size - n + 1, 1), 0)
    return grams[keep], np.concatenate([[0], np.cumsum(count)])
