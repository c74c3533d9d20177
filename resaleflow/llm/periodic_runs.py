"""Finds periodic runs: stretches of a text in which the same few words come again and again.

The suffixes of a text, sorted, stand beside those with which they have the most words in common.
Neighbours are united by falling number of common words, so that a set always holds the
positions from which that many words agree. If two positions become next to each other in a
set and are no further apart than the words in common reach, the stretch between them
repeats: its distance is the period of a run. Every run shows up this way at its first word.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from resaleflow.llm.frames import map_columns
from resaleflow.llm.text_arrays import TextChunk, chunks, covered, full_windows, window_hashes, word_hashes

_RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def _repetitive(chunk: TextChunk, words: np.ndarray, size: int) -> np.ndarray:
    """Which texts have a window of `size` words twice."""
    at = full_windows(chunk, size)
    text, hashes = chunk.text_of_word()[at], window_hashes(words, size)[at]
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    again = (text[1:] == text[:-1]) & (hashes[1:] == hashes[:-1])
    return np.bincount(text[1:][again], minlength=len(chunk.word_at) - 1) > 0


def _sorted_suffixes(words: np.ndarray, end: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, and which share `least` words or more with the one before (some that share fewer are among them).

    `end` says for each position where its text ends; there and only there `words` is 0. Sorting by
    1, 2, 4, ... words goes on with those that are still equal to another.
    """
    rank = np.unique(words, return_inverse=True)[1]
    suffixes = np.argsort(rank, kind="stable")
    rank = np.searchsorted(rank[suffixes], rank)
    near = np.concatenate([[False], np.diff(rank[suffixes]) == 0])
    near[: np.count_nonzero(words == 0)] = False
    size, places = 1, np.flatnonzero(near | np.append(near[1:], False))
    while len(places):
        own = suffixes[places]
        group, then = rank[own], rank[np.minimum(own + size, end[own])]
        order = np.lexsort((then, group))
        own, group, then = own[order], group[order], then[order]
        suffixes[places] = own
        first = np.concatenate([[True], (group[1:] != group[:-1]) | (then[1:] != then[:-1])])
        rank[own] = np.maximum.accumulate(np.where(first, places, 0))
        size *= 2
        if size <= least:
            near[places[first]] = False
        alone = first & np.append(first[1:], True)
        places = places[~alone]
    return suffixes, near


def _common_words(words: list[int], suffixes: np.ndarray, near: np.ndarray) -> np.ndarray:
    """How many words each marked suffix shares with the one before; going on by one word loses one at most."""
    marked = np.flatnonzero(near)
    order = np.argsort(suffixes[marked])
    common, last, out = 0, 0, []
    for i, j in zip(suffixes[marked][order].tolist(), suffixes[marked - 1][order].tolist(), strict=True):
        common = max(common - i + last, 0)
        while words[i + common] == words[j + common] != 0:
            common += 1
        last = i
        out.append(common)
    shared = np.zeros(len(suffixes), np.int64)
    shared[marked[order]] = out
    return shared


def _seeds(words: list[int], suffixes: np.ndarray, shared: np.ndarray, min_words: int, min_repeats: int) -> list[tuple[int, int, int]]:
    """First word, length and period of runs, found while sets of positions are united; some also come with a multiple of their period."""
    joints = np.flatnonzero(shared)
    joints = joints[np.argsort(-shared[joints], kind="stable")]
    # A set is a stretch of the sorted suffixes. It is known by its two ends, each of which names the other.
    other_end: dict[int, int] = {}
    positions: dict[int, list[int]] = {}
    found = []
    for joint, common in zip(joints.tolist(), shared[joints].tolist(), strict=True):
        left, right = other_end.pop(joint - 1, joint - 1), other_end.pop(joint, joint)
        other_end[left], other_end[right] = right, left
        small = positions.pop(left, None) or [int(suffixes[left])]
        large = positions.pop(joint, None) or [int(suffixes[joint])]
        if len(small) > len(large):
            small, large = large, small
        before = -1
        for position in small:
            at = bisect_left(large, position)
            new = [(large[at - 1], position)] if at and large[at - 1] != before else []
            if at < len(large):
                new.append((position, large[at]))
            for a, b in new:
                period = b - a
                if period * (min_repeats - 1) <= common and common + period >= min_words and (not a or words[a - 1] != words[b - 1] or not words[a - 1]):
                    found.append((a, common + period, period))
            large.insert(at, position)
            before = position
        positions[left] = large
    return found


def runs_of_chunk(chunk: TextChunk, min_words: int, min_repeats: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word within the chunk, length and period of all runs, by first word, then period."""
    hashes = word_hashes(chunk)
    least = min(max(min_words - q, (min_repeats - 1) * q) for q in range(1, min_words + 1))
    some = np.flatnonzero(_repetitive(chunk, hashes, least))
    if not len(some):
        return (np.zeros(0, np.int64),) * 3
    # The words of these texts, numbered from 1, and a 0 after each text.
    sizes = chunk.n_words[some]
    ends = np.cumsum(sizes + 1) - 1
    end = np.repeat(ends, sizes + 1)
    shift = np.repeat(chunk.word_at[some] - (ends - sizes), sizes + 1)
    inner = np.ones(len(end), bool)
    inner[ends] = False
    words = np.zeros(len(end), np.int64)
    own = hashes[(np.arange(len(end)) + shift)[inner]]
    # Equal words of different texts get different numbers, so that sets stay within a text.
    pairs = np.unique(own, return_inverse=True)[1] + np.repeat(np.arange(len(some)), sizes) * len(own)
    words[inner] = np.unique(pairs, return_inverse=True)[1] + 1
    suffixes, near = _sorted_suffixes(words, end, least)
    listed = words.tolist()
    found = _seeds(listed, suffixes, _common_words(listed, suffixes, near), min_words, min_repeats)
    starts, lengths, periods = np.array(found, np.int64).reshape(-1, 3).T
    order = np.lexsort((periods, lengths, starts))
    starts, lengths, periods = starts[order], lengths[order], periods[order]
    # Of the same stretch only the smallest period counts.
    smallest = np.concatenate([[True], (np.diff(starts) != 0) | (np.diff(lengths) != 0)])[: len(starts)]
    starts, lengths, periods = starts[smallest], lengths[smallest], periods[smallest]
    order = np.lexsort((periods, starts))
    return (starts + shift[starts])[order], lengths[order], periods[order]


def _collapsed(chunk: TextChunk, dropped: np.ndarray) -> pa.Array:
    """The texts' other words, joined by blanks."""
    words, ends = np.flatnonzero(~dropped), chunk.ends + 1
    keep = covered(len(chunk.data), chunk.starts[words], ends[words] - chunk.starts[words])
    data = chunk.data.copy()
    data[chunk.ends] = 32
    last = np.zeros(len(chunk.data), bool)  # no blank after the last word of a text
    text = chunk.text_of_word()[words]
    last[chunk.ends[words[np.append(text[1:] != text[:-1], True)]] if len(words) else words] = True
    keep &= ~last
    offsets = np.concatenate([[0], np.cumsum(keep)])[chunk.text_at]
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[keep])).cast(pa.string())


def find_runs(documents: DataFrame, min_words: int = 6, min_repeats: int = 4) -> DataFrame:
    """Adds `runs` and `collapsed`, in place of columns of that name.

    Words are runs of characters other than ASCII white space, compared exactly. A run is a stretch
    of consecutive words in which words a period apart are equal, which no word beside it prolongs,
    and which has `min_words` words and `min_repeats` times its smallest period at least.
    `runs` lists first word (from 0), length and period of each, by first word, then period.
    `collapsed` is the text without what runs repeat: of each run the first period stays, unless
    another run repeats it. Its words are joined by single blanks.

    A null or empty text, or one of white space, has no runs and an empty `collapsed`. Runs may
    overlap. No row is dropped or merged, and other columns stay as they are.
    """

    def run(batch: pa.RecordBatch) -> dict:
        sizes, parts, texts = [], [], []
        for chunk in chunks(batch.column("text")):
            starts, lengths, periods = runs_of_chunk(chunk, min_words, min_repeats)
            texts.append(_collapsed(chunk, covered(len(chunk.starts), starts + periods, lengths - periods)))
            text = np.searchsorted(chunk.word_at, starts, "right") - 1
            sizes.append(np.bincount(text, minlength=len(chunk.text_at) - 1))
            parts.append((starts - chunk.word_at[text], lengths, periods))
        columns = [pa.array(np.concatenate(x).astype(np.int64)) for x in zip(*parts, strict=True)]
        offsets = pa.array(np.concatenate([[0], np.cumsum(np.concatenate(sizes))]).astype(np.int32))
        found = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(columns, ["start", "length", "period"]))
        return {"runs": found, "collapsed": pa.concat_arrays(texts)}

    return map_columns(documents, f"runs {_RUNS}, collapsed string", run)


def runs_digest(documents: DataFrame) -> DataFrame:
    """Per document the number of runs, its longest run, and SHA-256 digests of all runs and of the collapsed text.

    Of equally long runs the first by first word, then period, is taken; its exponent is length by period, in thousandths.
    The runs' digest is over a line `start,length,period` for each.
    """

    def line(run: Column) -> Column:
        return F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))

    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    found = find_runs(documents.select("doc_id", "text")).withColumn("longest", longest)
    length, start, period = F.col("longest.length"), -F.col("longest.col2"), -F.col("longest.col3")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(length * 1000 / period).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
