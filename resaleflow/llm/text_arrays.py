"""Words of many texts at once, as numpy arrays over the bytes of an Arrow column.

Functions that run inside Spark tasks read a batch through `chunks`, which hands over about a
megabyte of text at a time, so that their arrays stay small whatever the batch holds. Only
a single text longer than that makes a larger chunk; no text is ever cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = (1 << 20) - 1
#: Word separators: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACES = b" \t\n\v\f\r"

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True
_LINE_FEED, _NOTHING = pa.scalar("\n", pa.large_string()), pa.scalar("", pa.large_string())
_U64 = np.uint64
_BYTE_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95


class TextChunk:
    """Some texts of a batch: their bytes, each text followed by a line feed, and their words.

    `data[text_at[i]:text_at[i + 1] - 1]` is text i; word j is `data[starts[j]:ends[j]]`; the words
    of text i are those from `word_at[i]` to `word_at[i + 1]`.
    """

    def __init__(self, rows: slice, data: np.ndarray, text_at: np.ndarray):
        self.rows, self.data, self.text_at = rows, data, text_at
        space = _IS_SPACE[data]
        edges = np.flatnonzero(space[1:] != space[:-1]) + 1
        if len(data) and not space[0]:
            edges = np.concatenate([[0], edges])
        self.starts, self.ends = edges[0::2], edges[1::2]
        self.word_at = np.searchsorted(self.starts, text_at)

    @property
    def n_words(self) -> np.ndarray:
        return np.diff(self.word_at)

    def text_of_word(self) -> np.ndarray:
        """For each word the number of its text within the chunk."""
        return np.repeat(np.arange(len(self.word_at) - 1), self.n_words)


def chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[TextChunk]:
    """The texts in order, in chunks of about `max_bytes`; a null text counts as an empty one."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False) + 1
    total = np.cumsum(sizes)
    first = 0
    while first < len(texts):
        before = total[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(total, before + max_bytes, "right")))
        part = pc.binary_join_element_wise(texts[first:last], _LINE_FEED, _NOTHING)
        text_at = np.concatenate([[0], total[first:last] - before]).astype(np.int64)
        offset = np.frombuffer(part.buffers()[1], np.int64, 1, part.offset * 8)[0]
        data = np.frombuffer(part.buffers()[2], np.uint8, int(text_at[-1]), int(offset))
        yield TextChunk(slice(first, last), data, text_at)
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Scatters 64-bit values, so that every bit of the result depends on all bits of the input."""
    x = (x ^ (x >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U64(27))) * _U64(0x94D049BB133111EB)
    return x ^ (x >> _U64(31))


class _Powers:
    """Powers of an odd number and of its inverse, modulo 2**64, kept as far as they were asked for."""

    def __init__(self, base: int):
        self.bases = (base, pow(base, -1, 1 << 64))
        self.kept = tuple(np.ones(1, _U64) for _ in self.bases)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.kept[0]) < n:
            size = 1 << max(n - 1, 1).bit_length()
            self.kept = tuple(np.cumprod(np.where(np.arange(size) > 0, _U64(b), _U64(1))) for b in self.bases)
        return self.kept[0][:n], self.kept[1][:n]


_OF_BYTES, _OF_WORDS = _Powers(_BYTE_BASE), _Powers(_WORD_BASE)
_BYTE_VALUES = mix(np.arange(1, 257, dtype=_U64) * _U64(0x9E3779B97F4A7C15))


def _range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, powers: _Powers) -> np.ndarray:
    up, down = powers.upto(len(values) + 1)
    sums = np.zeros(len(values) + 1, _U64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(_U64))


def word_hashes(chunk: TextChunk) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    return _range_hashes(_BYTE_VALUES[chunk.data], chunk.starts, chunk.ends, _OF_BYTES)


def span_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word sequence `words[start:end]`, given the words' own hashes."""
    return _range_hashes(words, starts, ends, _OF_WORDS)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """`span_hashes` of all windows of `size` words, by their first word."""
    starts = np.arange(max(0, len(words) - size + 1))
    return span_hashes(words, starts, starts + size)


def full_windows(chunk: TextChunk, size: int) -> np.ndarray:
    """First words of the windows of `size` words that lie within one text."""
    n, left = len(chunk.starts), np.repeat(chunk.word_at[1:], chunk.n_words)
    return np.flatnonzero(np.arange(n) + size <= left)


def covered(n: int, starts: np.ndarray, size) -> np.ndarray:
    """Which of n places lie in one of the ranges that begin at `starts` and are `size` long."""
    edges = np.bincount(starts, minlength=n + 1)[: n + 1] - np.bincount(starts + size, minlength=n + 1)[: n + 1]
    return np.cumsum(edges[:n]) > 0


def byte_span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range `data[start:end]`."""
    return _range_hashes(_BYTE_VALUES[data], starts, ends, _OF_BYTES)


def per_text(chunk: TextChunk, flags: np.ndarray) -> np.ndarray:
    """How many bytes of each text have their flag set; the closing line feed does not count."""
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[chunk.text_at[1:] - 1] - total[chunk.text_at[:-1]]
