"""Token ids of whole texts with the tokenizers library, encoding each distinct word once."""

from __future__ import annotations

import functools
import os
import re
from itertools import chain

import numpy as np

#: White space next to more of it, or at the end of a text, belongs to a run that must stay whole.
SPACE_RUN = re.compile(r"\s\s|\s\Z")
#: Places before a single space or line feed between other characters, where byte-level tokenizers always begin a new piece.
CUT = re.compile(r"(?<=\S)(?=[ \n]\S)")
#: Words that are encoded in one call.
TOGETHER = 50


def independent_parts(text: str) -> list[str | tuple[str]]:
    """Keys of the parts of a text that can be encoded apart, in order.

    A string that begins with a line feed stands for itself, any other string
    for itself after a space.  A one-string tuple must be encoded alone.
    """
    if not SPACE_RUN.search(text):
        first, *rest = text.replace("\n", " \n").split(" ")
        return [(first,), *rest] if first else rest
    first, *rest = CUT.split(text)
    return [(first,), *[(x,) if x[-1].isspace() else x[1:] if x[0] == " " else x for x in rest]]


class Codes(dict):
    """Numbers keys as they come and keeps the new ones for encoding."""

    def __init__(self, known: list = ()):
        super().__init__(zip(known, range(len(known))))
        self.new: list[str | tuple[str]] = []

    def __missing__(self, key):
        self.new.append(key)
        self[key] = code = len(self)
        return code

    def take_new(self) -> tuple[list[str], np.ndarray]:
        """The texts of the new keys, and which of them must be encoded alone."""
        new, self.new = self.new, []
        alone = np.fromiter((isinstance(k, tuple) for k in new), bool, len(new))
        return [k[0] if isinstance(k, tuple) else k if k[0] == "\n" else " " + k for k in new], alone


def most_used(codes: Codes, used: np.ndarray) -> tuple[Codes, np.ndarray]:
    """The more used half of the keys under new numbers, and their old numbers."""
    stay = np.sort(np.argsort(-used, kind="stable")[:len(used) // 2])
    keys = list(codes)
    return Codes([keys[i] for i in stay.tolist()]), stay


def spread(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The positions ``start, start + 1, ...`` of all stretches in a row."""
    end = np.cumsum(size)
    return np.repeat(start - end + size, size) + np.arange(end[-1] if len(end) else 0)


def byte_ends(texts: list[str]) -> np.ndarray:
    """Where each text ends if their bytes are written in a row."""
    return np.cumsum(np.fromiter((len(t) if t.isascii() else len(t.encode()) for t in texts), np.int64, len(texts)))


def in_calls(texts: list[str], alone: np.ndarray) -> list[str]:
    """The texts in the same order, neighbours joined unless one of them must be encoded alone."""
    cut = np.arange(1, len(texts) + 1) % TOGETHER == 0
    cut |= alone
    cut[:-1] |= alone[1:]
    ends = np.flatnonzero(cut[:-1]) + 1 if len(texts) else []
    bounds = [0, *map(int, ends), len(texts)]
    return ["".join(texts[a:b]) for a, b in zip(bounds[:-1], bounds[1:]) if a < b]


class TextEncoder:
    """Encodes texts exactly as the tokenizer does, without special tokens.

    A byte-level tokenizer always begins a new piece at a single space or line
    feed between other characters, so words can be encoded apart and
    remembered.  Runs of white space stay with the words around them; texts
    under other tokenizers are encoded whole.  ``keep`` words and
    ``keep_chars`` characters bound what is remembered; beyond them the less
    used half is forgotten.
    """

    def __init__(self, path: str, keep: int = 600_000, keep_chars: int = 30_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        before = self.tokenizer.pre_tokenizer
        self.by_word = type(before).__name__ == "ByteLevel" and not before.add_prefix_space and self.tokenizer.normalizer is None
        if self.by_word:  # a byte-level piece has one character for each byte
            self.bytes_of = np.array([len(self.tokenizer.id_to_token(i) or "") for i in range(self.tokenizer.get_vocab_size())], np.int64)
        self.keep, self.keep_chars = keep, keep_chars
        self.codes, self.chars, self.used = Codes(), 0, np.zeros(0, np.int64)
        self.ids, self.start, self.size = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _forget(self) -> None:
        self.codes, stay = most_used(self.codes, self.used)
        self.used, size = self.used[stay] // 2, self.size[stay]
        self.ids = self.ids[spread(self.start[stay], size)]
        self.start, self.size = np.cumsum(size) - size, size
        self.chars = sum(len(k) if isinstance(k, str) else len(k[0]) for k in self.codes)

    def ids_of(self, texts: list[str], alone: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and how many each text has."""
        calls = in_calls(texts, alone) if self.by_word else texts
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(calls, add_special_tokens=False)]
        flat = np.array(list(chain.from_iterable(ids)), np.uint32)
        if not self.by_word:
            return flat, np.fromiter(map(len, ids), np.int64, len(ids))
        return flat, np.diff(np.searchsorted(np.cumsum(self.bytes_of[flat]), byte_ends(texts), "right"), prepend=0)

    def _learn(self) -> None:
        new, alone = self.codes.take_new()
        ids, size = self.ids_of(new, alone)
        self.chars += sum(map(len, new))
        self.start = np.concatenate([self.start, len(self.ids) + np.cumsum(size) - size])
        self.size = np.concatenate([self.size, size])
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row and the bounds of each text; null counts as empty."""
        if len(self.codes) > self.keep or self.chars > self.keep_chars:
            self._forget()
        code, found, words = self.codes.__getitem__, [], [0]
        for text in texts:
            parts = independent_parts(text) if text and self.by_word else [(text,)] if text else []
            found.extend(map(code, parts))
            words.append(len(parts))
        if self.codes.new:
            self._learn()
        found = np.array(found, np.int64)
        self.used = np.bincount(found, minlength=len(self.codes)) + np.pad(self.used, (0, len(self.codes) - len(self.used)))
        size = self.size[found]
        return self.ids[spread(self.start[found], size)], np.concatenate([[0], np.cumsum(size)])[np.cumsum(words)]


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The encoder of this worker process, shared by its tasks."""
    return TextEncoder(path)
