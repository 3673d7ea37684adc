"""Batch encoding with the tokenizers library that encodes each distinct word once.

Byte-level BPE vocabularies split a text into words before they look for
merges. A text whose words are separated by single spaces or line breaks can be cut
there without changing the ids. Corpora repeat their words, so the ids of each distinct piece are found once and
copied from then on. Other texts are encoded whole.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

#: Bytes that the table of pieces may hold, and what an entry takes besides its letters.
HELD_BYTES, ENTRY_BYTES = 120_000_000, 150
AT_ONCE = 500


class _Numbered(dict):
    """Numbers keys in the order they are met and notes the new ones."""

    def __init__(self) -> None:
        self.new: list[str] = []

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        self.new.append(key)
        return number


def _room(old: np.ndarray, used: int, size: int) -> np.ndarray:
    """A longer array with the ``used`` first values of ``old``; the rest takes no memory until it is written."""
    new = np.empty(size, old.dtype)
    new[:used] = old[:used]
    return new


class _Spans:
    """A growing table of rows of different length; its arrays double when they are full."""

    def __init__(self) -> None:
        self.n_rows = self.n_values = 0
        self.starts, self.sizes, self.values = (np.empty(1024, np.uint32) for _ in range(3))

    def add(self, values: np.ndarray, sizes: np.ndarray) -> None:
        rows, ends = self.n_rows + len(sizes), self.n_values + len(values)
        if rows > len(self.sizes):
            self.starts, self.sizes = (_room(x, self.n_rows, 2 * rows) for x in (self.starts, self.sizes))
        if ends > len(self.values):
            self.values = _room(self.values, self.n_values, 2 * ends)
        self.starts[self.n_rows:rows] = self.n_values + np.cumsum(sizes) - sizes
        self.sizes[self.n_rows:rows] = sizes
        self.values[self.n_values:ends] = values
        self.n_rows, self.n_values = rows, ends

    def of(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows' values one after another, and the rows' lengths."""
        own = self.sizes[rows].astype(np.int64)
        ends = np.cumsum(own)
        at = np.repeat(self.starts[rows] - ends + own, own)
        at += np.arange(len(at))
        return self.values[at], own


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The sum of each run of ``sizes`` values."""
    return np.diff(np.append(0, np.cumsum(values))[np.append(0, np.cumsum(sizes))])


def _counts(rows: list) -> np.ndarray:
    return np.fromiter(map(len, rows), np.int64, len(rows))


class PieceEncoder:
    """Encodes texts to the ids that the vocabulary gives for the whole text, without special tokens added."""

    def __init__(self, vocabulary: str):
        # A task has one core; more threads only hold more memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.line_break = self._ids("\n")[0]
        self._forget()

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _forget(self) -> None:
        self.pieces, self.piece_ids, self.held = _Numbered(), _Spans(), 0

    def _learn(self) -> None:
        """Find the ids of the pieces met since the last call: a space or a line break, and the word after it."""
        new = self.pieces.new
        self.held += sum(map(len, new)) + ENTRY_BYTES * len(new)
        first = np.fromiter((p[0] == "\n" for p in new), bool, len(new))
        words = [p[1:] if p[0] == "\n" else f" {p}" for p in new]
        lines = ["\n".join([*words[i:i + AT_ONCE], ""]) for i in range(0, len(words), AT_ONCE)]
        start = 0
        for found in self.tokenizer.encode_batch_fast(lines, add_special_tokens=False):
            ids = np.array(found.ids, np.int64)
            ends = np.flatnonzero(ids == self.line_break)
            sizes = np.diff(np.append(-1, ends)) - 1
            own = first[start:start + len(sizes)]
            ids = np.insert(ids[ids != self.line_break], (np.cumsum(sizes) - sizes)[own], self.line_break)
            self.piece_ids.add(ids, sizes + own)
            start += len(sizes)
        self.pieces.new = []

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text; null counts as empty."""
        if self.held > HELD_BYTES:
            self._forget()
        out: list[np.ndarray | None] = [None] * len(texts)
        regular, numbers = [], []
        for i, text in enumerate(texts):
            if text and " ".join(text.split()) == text.replace("\n", " "):
                regular.append(i)
                numbers.append(list(map(self.pieces.__getitem__, f"\n{text}".replace("\n", " \n").split(" ")[1:])))
            else:
                out[i] = np.array(self._ids(text) if text else [], np.uint32)
        if regular:
            self._learn()
            ids, n_ids = self.piece_ids.of(np.fromiter(chain.from_iterable(numbers), np.int64))
            sizes = _sums(n_ids, _counts(numbers))
            for i, end, size in zip(regular, np.cumsum(sizes).tolist(), sizes.tolist(), strict=True):
                out[i] = ids[end - size + 1:end]  # without the line break put before the text
        return out


@lru_cache(maxsize=1)
def shared_encoder(vocabulary: str) -> PieceEncoder:
    """This process's encoder; the tasks that run in it one after another go on with the words that it knows."""
    return PieceEncoder(vocabulary)
