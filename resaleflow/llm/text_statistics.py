"""Statistics of whole texts: lengths, letters, symbols, repeated lines and repeated passages."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from resaleflow.llm.text_arrays import TextChunk, byte_span_hashes, chunks, covered, full_windows, mix, per_text, span_hashes, word_hashes

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
#: All are counts, as longs.
NAMES = (
    "n_words", "n_chars", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_distinct_words",
    "n_upper", "n_digits", "n_marks", "n_exclaimed", "n_ended_lines",
)  # fmt: off

_U64 = np.uint64


def _table(chars: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


_SYMBOL, _DIGIT, _UPPER = _table(SYMBOLS), _table(b"0123456789"), _table(bytes(range(65, 91)))
_MARK, _END = _table(b"!\"'()+,-./:;=?@[\\]^_`{}~"), _table(b".!?:;\"')")


def _within(keys: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Keys that are equal only within one text."""
    return mix(keys + text.astype(_U64) * _U64(0x9E3779B97F4A7C15))


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys equal an earlier one, and which equal any other one."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later, any_other = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    any_other[order[1:]] = same
    any_other[order[:-1]] |= same
    return later, any_other


def _of_chunk(chunk: TextChunk) -> dict[str, np.ndarray]:
    data, n_texts, text = chunk.data, len(chunk.text_at) - 1, chunk.text_of_word()
    count = lambda of, flags: np.bincount(of[flags], minlength=n_texts)
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    words = word_hashes(chunk)
    windows = full_windows(chunk, REPEAT_WINDOW)
    _, again = _repeated(_within(span_hashes(words, windows, windows + REPEAT_WINDOW), text[windows]))
    in_repeat = covered(len(words), windows[again], REPEAT_WINDOW)
    distinct = ~_repeated(_within(words, text))[0]

    line_ends = np.flatnonzero(data == 10)
    line_starts = np.concatenate([[0], line_ends[:-1] + 1]) if len(line_ends) else line_ends
    last_word = np.searchsorted(chunk.starts, line_ends)
    filled = np.flatnonzero(last_word > np.searchsorted(chunk.starts, line_starts))
    line_text = np.searchsorted(chunk.text_at, line_starts[filled], "right") - 1
    dup_line, _ = _repeated(_within(byte_span_hashes(data, line_starts[filled], line_ends[filled]), line_text))
    ended = _END[data[chunk.ends[last_word[filled] - 1] - 1]]
    upper = _UPPER[data]
    upper[1:] |= (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)  # capitals with accents
    return {
        "n_words": chunk.n_words,
        "n_chars": per_text(chunk, (data & 0xC0) != 0x80),
        "word_chars": np.bincount(text, (chars[chunk.ends] - chars[chunk.starts]), minlength=n_texts),
        "n_symbols": per_text(chunk, _SYMBOL[data]),
        "n_lines": np.bincount(line_text, minlength=n_texts),
        "n_dup_lines": count(line_text, dup_line),
        "n_repeat_words": count(text, in_repeat),
        "n_distinct_words": count(text, distinct),
        "n_upper": per_text(chunk, upper),
        "n_digits": per_text(chunk, _DIGIT[data]),
        "n_marks": per_text(chunk, _MARK[data]),
        "n_exclaimed": per_text(chunk, data == 33),
        "n_ended_lines": count(line_text, ended),
    }


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """All of NAMES for each text; a null text counts as an empty one.

    A word is a run of characters other than ASCII white space; `word_chars` counts the characters
    in words; lines count if they hold a word; `n_dup_lines` are lines equal to an earlier one;
    `n_repeat_words` are words in windows of REPEAT_WINDOW words that the text has at least twice.
    """
    parts = [_of_chunk(chunk) for chunk in chunks(texts)]
    return {name: np.concatenate([p[name] for p in parts]).astype(np.int64) if parts else np.zeros(0, np.int64) for name in NAMES}
