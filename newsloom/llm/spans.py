"""Vectorised words, lines and hashes of whole Arrow text columns.

A word is a maximal run of characters other than the six ASCII white-space characters.  Hashes are 64-bit
polynomial sums taken from running totals, so a span of any length costs the same.  Work goes through a few
megabytes of text at a time; a longer text is taken alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
_BLOCK = 1 << 17
_BASE = 0x9E3779B97F4A7C15
_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (one to one)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = scramble(np.arange(1, 257, dtype=np.uint64))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 1 << 64)
    out = []
    for base in (_BASE, inverse):
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return out[0], out[1]


_TABLES = _powers(2 * _BLOCK)


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``values[start:end]`` for each span; starts and ends must both ascend."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        base = int(starts[i])
        j = max(i + 1, int(np.searchsorted(ends, base + _BLOCK, "right")))
        width = int(ends[j - 1]) - base
        power, inverse = _TABLES if width < 2 * _BLOCK else _powers(width + 1)
        part = values[base:base + width]
        part = _BYTE[part] if part.dtype == np.uint8 else part
        total = np.zeros(width + 1, np.uint64)
        np.cumsum(part * power[:width], out=total[1:])
        a, b = starts[i:j] - base, ends[i:j] - base
        out[i:j] = (total[b] - total[a]) * inverse[a] + (b - a).astype(np.uint64)
        i = j
    return scramble(out)


class Texts:
    """The bytes of a text column, with its words: ``first[i]:first[i + 1]`` are the words of text ``i``.

    ``fold`` maps every byte to the one to read instead, such as a capital to its small letter.
    """

    def __init__(self, column: pa.Array, fold: np.ndarray | None = None):
        column = pc.fill_null(column, "").cast(pa.large_string())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
        low, high = (int(offsets[0]), int(offsets[-1])) if len(column) else (0, 0)
        self.offsets = offsets - low if len(column) else np.zeros(1, np.int64)
        self.bytes = np.frombuffer(data, np.uint8)[low:high] if high > low else np.zeros(0, np.uint8)
        if fold is not None:
            self.bytes = fold[self.bytes]
        self.solid = ~_WHITE[self.bytes]
        begin, end = self.solid.copy(), self.solid.copy()
        begin[1:] &= ~self.solid[:-1]
        end[:-1] &= ~self.solid[1:]
        if high > low:
            heads = self.offsets[:-1][self.offsets[:-1] < high - low]
            tails = self.offsets[1:][self.offsets[1:] > 0] - 1
            begin[heads] = self.solid[heads]
            end[tails] = self.solid[tails]
        self.starts = np.flatnonzero(begin)
        self.ends = np.flatnonzero(end) + 1
        self.first = np.searchsorted(self.starts, self.offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def hashes(self) -> np.ndarray:
        """One hash per word."""
        return span_hashes(self.bytes, self.starts, self.ends)

    def fingerprints(self) -> np.ndarray:
        """One signed 64-bit hash per whole text; an empty text has 0."""
        full = np.flatnonzero(np.diff(self.offsets))
        out = np.zeros(len(self), np.uint64)
        out[full] = span_hashes(self.bytes, self.offsets[full], self.offsets[full + 1])
        return out.view(np.int64)

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Text number, line number within the text, start and end of every line, blank ones included."""
        breaks = np.flatnonzero(self.bytes == 10)
        starts = np.sort(np.concatenate([self.offsets[:-1], breaks + 1]), kind="stable")
        # A break that closes its text is followed by that text's empty last line, then by the next text.
        before = np.searchsorted(breaks, self.offsets)
        count = np.diff(before) + 1
        text = np.repeat(np.arange(len(self)), count)
        opens = np.cumsum(count) - count
        number = np.arange(len(text)) - opens[text]
        ends = np.empty(len(text), np.int64)
        last = np.zeros(len(text), bool)
        last[opens + count - 1] = True
        ends[last] = self.offsets[1:]
        ends[~last] = breaks
        return text, number, starts, ends

    def windows(self, size: int) -> np.ndarray:
        """First word of every run of ``size`` words that stays within one text."""
        stop = np.repeat(self.first[1:], np.diff(self.first))
        here = np.arange(len(self.starts))
        return here[here + size <= stop]

    def total(self, flags: np.ndarray) -> np.ndarray:
        """Sum over each text of per-byte ``flags``."""
        return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[self.offsets])

    def word_total(self, flags: np.ndarray) -> np.ndarray:
        """Sum over each text of per-word ``flags``."""
        return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[self.first])


def covered(n: int, starts: np.ndarray, size: int | np.ndarray) -> np.ndarray:
    """Which of ``n`` places lie in a run of ``size`` places from one of ``starts``."""
    step = np.bincount(starts, minlength=n + 1) - np.bincount(starts + size, minlength=n + 1)
    return np.cumsum(step[:n]) > 0


def sliced(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes of text, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(sizes, dtype=np.int64)
        at = 0
        while at < len(total):
            done = int(total[at - 1]) if at else 0
            to = max(at + 1, int(np.searchsorted(total, done + limit, "right")))
            yield batch.slice(at, to - at)
            at = to


def joined_words(texts: Texts, keep: np.ndarray) -> pa.Array:
    """Each text rebuilt from its kept words, one space between them."""
    body = texts.bytes.copy()
    text = np.repeat(np.arange(len(texts)), np.diff(texts.first))[keep]
    ends = texts.ends[keep]
    between = ends[:-1][text[1:] == text[:-1]]
    chosen = np.zeros(len(body), bool)
    if len(keep):
        word = np.cumsum(np.bincount(texts.starts, minlength=len(body))) - 1
        chosen = texts.solid & keep[np.maximum(word, 0)]
    chosen[between] = True
    body[between] = 32
    offsets = np.concatenate([[0], np.cumsum(chosen, dtype=np.int64)])[texts.offsets]
    return pa.Array.from_buffers(pa.large_string(), len(texts), [
        None, pa.py_buffer(offsets), pa.py_buffer(body[chosen])]).cast(pa.string())
