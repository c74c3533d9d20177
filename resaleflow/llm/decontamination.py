"""Finds passages of documents that nearly equal an item of a benchmark.

Similar means few inserted, deleted or replaced words. Items are cut into overlapping blocks, one of
which has no more than its share of the edits. Random walks, as Chakraborty, Goldenberg and Koucky
proposed, turn blocks and the windows of a text into sequences that few edits leave alike in most
places: a walk stays at a word or goes on by a random bit of that word. Blocks and windows that agree in
two places sampled from one of many walks are candidates, for which the whole item is compared
exactly with the words around the window.

Before that, windows are dropped that have too few words, or too few rare words, in common with
all blocks of their length together, which loses nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from resaleflow.llm.frames import free_name, text_key
from resaleflow.llm.text_arrays import chunks, mix, word_hashes

#: Share of an item's words that may be edited.
MAX_EDITS = 0.2
#: Items are cut into blocks of that many words, which begin that many words apart; shorter items are a block of their own.
BLOCK_WORDS, BLOCK_STEP = 20, 10
#: A block of 20 words with 4 edits agrees with its window in two of the places sampled from one of so many walks in 99% of cases, whatever the kind of edits.
WALKS, SAMPLED_PLACES = 16, 3
#: That many of a block's rare words must occur in a window: of any so many more than may be edited, at least these remain.
RARE_WORDS = 6
#: A benchmark is broadcast as a whole up to that many words, a few times as many bytes; only a larger one takes several passes.
BROADCAST_WORDS = 5_000_000
_FOUND = "doc_id long, item_id long, first_word long, n_words long, n_edits long"
_U64 = np.uint64


def _lower(data: np.ndarray) -> np.ndarray:
    return data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)


def _distances(a: np.ndarray, b: np.ndarray, free_start: bool) -> np.ndarray:
    """Edits between each row of `a` and the first 0, 1, 2, ... words of that row of `b`, or the best stretch that ends there."""
    places = np.arange(b.shape[1] + 1, dtype=np.int32)
    row = np.tile(places * (not free_start), (len(a), 1))
    for i in range(a.shape[1]):
        new = np.empty_like(row)
        new[:, 0] = i + 1
        new[:, 1:] = np.minimum(row[:, 1:] + 1, row[:, :-1] + (a[:, i : i + 1] != b))
        row = np.minimum.accumulate(new - places, axis=1) + places
    return row


def edit_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Word insertions, deletions and replacements between the rows of two arrays; zeros that fill up `b` are no words."""
    return _distances(a, b, False)[np.arange(len(b)), np.count_nonzero(b, axis=1)]


def closest_stretches(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each row of `b` the stretch of words with the fewest edits from that row of `a`: start, end and edits; of equal ones the longest.

    Zeros before and after the words of `b` are no words.
    """
    rows, n, word = np.arange(len(b)), b.shape[1], b != 0
    first, last = word.argmax(axis=1), n - word[:, ::-1].argmax(axis=1)
    edits = np.where(np.arange(n + 1) <= last[:, None], _distances(a, b, True), np.int32(1 << 30))
    end = n - edits[:, ::-1].argmin(axis=1)
    back = end[:, None] - 1 - np.arange(n)
    backwards = _distances(a[:, ::-1], np.where(back >= 0, b[rows[:, None], back], _U64(0)), False)
    backwards = np.where(np.arange(n + 1) <= (end - first)[:, None], backwards, np.int32(1 << 30))
    return end - (n - backwards[:, ::-1].argmin(axis=1)), end, edits[rows, end]


def _walk_keys(windows: np.ndarray) -> Iterator[np.ndarray]:
    """For each walk and two of its sampled places a hash of the words there; equal windows have all in common, similar ones mostly some."""
    n = windows.shape[1]
    # A walk stays at the 0 behind the last word.
    words = np.column_stack([windows, np.zeros(len(windows), _U64)]).ravel()
    begin = np.arange(len(windows)) * (n + 1)
    for walk in range(WALKS):
        sampled = np.sort(np.random.default_rng(walk).permutation(max(n * 9 // 5, 1))[:SAMPLED_PLACES])
        bits = np.where(words != 0, mix(words * _U64(2 * walk + 1) + _U64(walk)), _U64(0)).view(np.int64)
        place, seen = begin.copy(), []
        for step in range(sampled[-1] + 1):
            if step in sampled:
                seen.append(words[place])
            place += (bits[place] >> step) & 1
        for i, j in combinations(range(len(seen)), 2) if len(seen) > 1 else [(0, 0)]:
            place_pair = ((walk * SAMPLED_PLACES + i) * SAMPLED_PLACES + j) * 0xBF58476D1CE4E5B9 % (1 << 64)
            yield seen[i] * _U64(0x9E3779B97F4A7C15) + seen[j] * _U64(0xD1342543DE82EF95) + _U64(place_pair)


class _Blocks:
    """The blocks of one length: the items they are from, where they begin there, and the keys by which they are met."""

    def __init__(self, n: int, places: list[tuple[int, int]], words: list[np.ndarray], most: int):
        self.n, self.most = n, most
        self.item, self.offset = np.array(places, np.int64).T
        self.words = blocks = np.array([words[i][at : at + n] for i, at in places])
        keys = np.concatenate(list(_walk_keys(blocks)))
        order = np.argsort(keys)
        self.keys, self.block = keys[order], (order % len(blocks)).astype(np.int32)
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[keys >> _U64(42)] = True
        self.used, times = np.unique(blocks, return_counts=True)
        self.least_rare = min(RARE_WORDS, n - most)
        # Any choice of words would do; those that few blocks have are the most telling.
        common = times[np.searchsorted(self.used, blocks)]
        rare = np.take_along_axis(blocks, np.lexsort((blocks, common), axis=1)[:, : most + RARE_WORDS], axis=1)
        self.rare = np.isin(self.used, rare)

    def windows(self, near: np.ndarray, words: np.ndarray, begin: np.ndarray, last: np.ndarray) -> np.ndarray:
        """First words of the windows that have enough words and rare words of blocks; `near` has the places of all words that blocks have."""
        rank = np.minimum(np.searchsorted(self.used, words[near]), len(self.used) - 1)
        hit = self.used[rank] == words[near]
        near, rare = near[hit], near[hit][self.rare[rank[hit]]]
        if len(rare) < self.least_rare:
            return rare[:0]
        # Windows with enough rare words in a row of them: those that reach from the first one to the last.
        first, final = rare[: len(rare) - self.least_rare + 1], rare[self.least_rare - 1 :]
        close = final - first < self.n
        begins, ends = np.maximum(final[close] - self.n + 1, 0), first[close] + 1
        sizes = ends - begins
        starts = np.unique(np.repeat(begins - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum()))
        # A text that is slightly shorter than a block is a window as a whole.
        starts = starts[starts + self.n - np.where(starts == begin[starts], self.most, 0) <= last[starts]]
        return starts[np.searchsorted(near, starts + self.n) - np.searchsorted(near, starts) >= self.n - self.most]

    def met(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of windows and blocks that agree in one of the walks and have enough words in common."""
        pairs = []
        for keys in _walk_keys(windows):
            some = np.flatnonzero(self.maybe[keys >> _U64(42)])
            low = np.searchsorted(self.keys, keys[some])
            size = np.searchsorted(self.keys, keys[some], "right") - low
            blocks = self.block[np.repeat(low - np.cumsum(size) + size, size) + np.arange(size.sum())]
            pairs.append(np.repeat(some, size) * len(self.item) + blocks)
        window, block = np.divmod(np.unique(np.concatenate(pairs)), len(self.item))
        alike = [np.zeros(0, np.int64)]
        for part in range(0, len(window), 20_000):
            places = np.arange(part, min(part + 20_000, len(window)))
            left, own, missing = windows[window[places]], self.words[block[places]], np.zeros(len(places), np.int64)
            for i in range(self.n):
                missing += (left != own[:, i : i + 1]).all(axis=1)
                if i % 4 == 3 or i == self.n - 1:
                    places, left, own, missing = (x[missing <= self.most] for x in (places, left, own, missing))
            alike.append(places)
        alike = np.concatenate(alike)
        return window[alike], block[alike]


class _Items:
    """Benchmark items with their words, and their blocks by length."""

    def __init__(self, items: list[tuple[int | None, str]], max_edits: float):
        distinct = {}
        for item_id, text in items:
            for chunk in chunks(pa.array([text])):
                chunk.data = _lower(chunk.data)
                if len(words := word_hashes(chunk)):
                    distinct.setdefault((item_id, words.tobytes()), words)
        self.ids, self.words = [i for i, _ in distinct], list(distinct.values())
        self.sizes = np.array([len(w) for w in self.words], np.int64)
        self.most = np.floor(self.sizes * max_edits + 1e-9).astype(np.int64)
        places: dict[int, list[tuple[int, int]]] = {}
        for i, size in enumerate(self.sizes.tolist()):
            n = min(size, BLOCK_WORDS)
            places.setdefault(n, []).extend((i, at) for at in sorted({*range(0, size - n, BLOCK_STEP), size - n}))
        # Blocks overlap, so that the best one of an item may have one edit more than its share.
        self.blocks = [_Blocks(n, p, self.words, int(max_edits * n + 1e-9) + (n == BLOCK_WORDS)) for n, p in sorted(places.items())]
        self.maybe = np.zeros(1 << 20, bool)
        for blocks in self.blocks:
            self.maybe[blocks.used >> _U64(44)] = True


def _compared(items: _Items, texts: dict[int, np.ndarray], rows: np.ndarray, item: np.ndarray, shift: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
    """Edits, start, length, row and item of each stretch close enough to an item that may begin about `shift` words into its text."""
    # Neighbouring windows meet the same item, so one comparison serves all that begin within its allowed edits.
    slack = items.most[item] + 1
    near = np.unique(np.column_stack([item, rows, shift // slack]), axis=0)
    for size in np.unique(items.sizes[near[:, 0]]).tolist():
        own = near[items.sizes[near[:, 0]] == size]
        slack = int(items.most[own[0, 0]]) + 1
        for some in np.array_split(own, len(own) * size * (size + 3 * slack) // 20_000_000 + 1):
            around = np.zeros((len(some), size + 3 * slack), _U64)
            begins = (some[:, 2] - 1) * slack
            for to, row, begin in zip(around, some[:, 1].tolist(), begins.tolist(), strict=True):
                words = texts[row][max(begin, 0) : begin + len(to)]
                to[max(-begin, 0) : max(-begin, 0) + len(words)] = words
            start, end, edits = closest_stretches(np.array([items.words[i] for i in some[:, 0]]), around)
            close = edits < slack
            yield from zip(*(x[close].tolist() for x in (edits, start + begins, end - start, some[:, 1], some[:, 0])), strict=True)


def _find(shared):
    def of_batch(batch: pa.RecordBatch) -> list[tuple]:
        items: _Items = shared.value
        texts, waiting = {}, {}
        for chunk in chunks(batch.column("text")):
            chunk.data = _lower(chunk.data)
            words, text = word_hashes(chunk), chunk.text_of_word()
            begin, last = chunk.word_at[:-1][text], chunk.word_at[1:][text]
            near = np.flatnonzero(items.maybe[words >> _U64(44)])
            for blocks in items.blocks:
                starts = blocks.windows(near, words, begin, last)
                if not len(starts):
                    continue
                own, at = text[starts], starts[:, None] + np.arange(blocks.n)
                windows = np.where(at < last[starts, None], words[np.minimum(at, len(words) - 1)], _U64(0))
                waiting.setdefault(blocks.n, []).append((windows, own + chunk.rows.start, starts - chunk.word_at[own]))
                for i in np.unique(own).tolist():
                    texts.setdefault(i + chunk.rows.start, words[chunk.word_at[i] : chunk.word_at[i + 1]].copy())
        met = []
        for blocks in items.blocks:
            if blocks.n in waiting:
                windows, rows, starts = (np.concatenate(x) for x in zip(*waiting[blocks.n], strict=True))
                for part in range(0, len(windows), 50_000):
                    window, block = blocks.met(windows[part : part + 50_000])
                    met.append((rows[window + part], blocks.item[block], starts[window + part] - blocks.offset[block]))
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        if met:
            for edits, start, size, row, item in _compared(items, texts, *(np.concatenate(x) for x in zip(*met, strict=True))):
                best[row, item] = min(best.get((row, item), (edits, start, size)), (edits, start, size))
        ids = batch.column("doc_id").to_pylist()
        return [(ids[row], items.ids[item], start, size, edits) for (row, item), (edits, start, size) in best.items()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = list(zip(*of_batch(batch), strict=True)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], [c.split()[0] for c in _FOUND.split(", ")])

    return run


def find_items(documents: DataFrame, benchmark: DataFrame, max_edits: float = MAX_EDITS) -> DataFrame:
    """Passages of `documents` (doc_id, text) close to an item of `benchmark` (item_id, text).

    Words are runs of characters other than ASCII white space, compared without regard to the case
    of A to Z. A passage is any stretch of a text that is at most `max_edits` of the item's words away from
    it. Per document and item the closest passage is returned: doc_id, item_id, first_word (from 0),
    n_words, n_edits. Passages with few edits are always found, those with the most allowed in 99% of cases or more. Items and texts that are null or have no word match nothing; equal items are
    all returned; documents that repeat are returned as often as they come. Other columns don't matter.

    Whole texts are searched in one pass, without a shuffle.
    """
    spark = documents.sparkSession
    texts, found = documents.select(F.col("doc_id").cast("long"), "text"), spark.createDataFrame([], _FOUND)
    block, size = [], 0

    def search(items: list) -> DataFrame:
        return texts.mapInArrow(_find(spark.sparkContext.broadcast(_Items(items, max_edits))), _FOUND)

    for row in benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null").distinct().toLocalIterator():
        block.append((row[0], row[1]))
        size += len(row[1].split()) + 1
        if size >= BROADCAST_WORDS:
            found, block, size = found.union(search(block)), [], 0
    return found.union(search(block)) if block else found


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, max_edits: float = MAX_EDITS) -> DataFrame:
    """The documents without those in whose text `find_items` finds an item; the text alone decides, not the doc_id."""
    own = free_name(documents, "found_text")
    found = find_items(documents.select(text_key().alias("doc_id"), "text"), benchmark, max_edits)
    return documents.join(found.select(F.col("doc_id").alias(own)).distinct(), text_key() == F.col(own), "left_anti")
