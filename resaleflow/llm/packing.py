"""Packs tokenized documents into sequences of fixed length, using few sequences.

Only the number of pieces of each length matters for a plan, so planning works on that
histogram, at most `capacity` numbers for any corpus. Patterns of a few lengths that fill a
sequence are enumerated on a coarse scale; non-negative least squares finds how often to repeat
each pattern so that they use up the histogram together; the counts are rounded down and
filled with real lengths, the last slot by whatever fits best. What is left goes, longest
first, to the sequence with the least room that still suffices. Pieces then take the places
planned for their length, each by its rank among the pieces of that length.
"""

from __future__ import annotations

import json
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window, functions as F

from resaleflow.llm.frames import keep_written

#: How byte-level BPE vocabularies of this family split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space that is too long for that pattern to go back in.
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
CLASSES, MOST_SLOTS = 64, 4
#: Pieces of one length are ranked in that many groups, which no single task has to hold together.
SALTS = 128


def byte_of_char() -> dict[str, int]:
    """Vocabulary files write printable bytes as themselves and the others as characters from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}


class Vocabulary(dict[bytes, int]):
    """Ids of byte strings; `special` has the ids of strings that are one token wherever a text has them."""

    def __init__(self, ids: dict[bytes, int], special: dict[str, int]):
        super().__init__(ids)
        self.special = special


def read_vocabulary(path: str) -> Vocabulary:
    """The byte strings, special tokens and ids of a byte-level BPE file (`tokenizer.json` form)."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    byte_of, special = byte_of_char(), {t["content"]: t["id"] for t in content.get("added_tokens", [])}
    ids = {bytes(byte_of[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}
    return Vocabulary(ids, special)


@lru_cache(maxsize=2)
def _encoding(items: tuple, special: tuple, pattern: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("byte-bpe", pat_str=pattern, mergeable_ranks=dict(items), special_tokens=dict(special))


def _at_long_space(text: str, special: tuple[str, ...]) -> Iterator[tuple[str, str]]:
    """The text in parts, each with the pattern that splits it: long white space is one piece, but its last character belongs to what follows."""
    start = 0
    for space in LONG_SPACE.finditer(text):
        end = space.end() - (space.end() < len(text) and not text.startswith(special, space.end()))
        yield SPLIT, text[start : space.start()]
        yield r"\s+", text[space.start() : end]
        start = end
    yield SPLIT, text[start:]


def tokenized_pieces(documents: DataFrame, vocabulary: Vocabulary, capacity: int = 2048, separator: int = 0) -> DataFrame:
    """Tokenizes whole texts, ends each with the id `separator`, and cuts those over `capacity`.

    Per piece: doc_id, piece, start, length and ids_crc32 (of the ids as unsigned little-endian
    32-bit integers). Of a text that is cut, the first piece is the one that may be shorter. A null
    text is empty, and so has the separator alone.
    """
    shared = documents.sparkSession.sparkContext.broadcast((tuple(vocabulary.items()), tuple(vocabulary.special.items())))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end, special, encodings = np.array([separator], "<u4"), tuple(s for s, _ in shared.value[1]), {}

        def encode(pattern: str, part: str) -> np.ndarray:
            if pattern not in encodings:
                encodings[pattern] = _encoding(*shared.value, pattern)
            return encodings[pattern].encode_to_numpy(part, allowed_special="all").astype("<u4", copy=False)

        for batch in batches:
            rows, pieces, starts, lengths, sums = [], [], [], [], []
            for row, text in enumerate(batch.column("text")):
                ids = np.concatenate([*(encode(*part) for part in _at_long_space(text.as_py() or "", special)), end])
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)] if len(ids) > capacity else [0, len(ids)]
                for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    rows.append(row), pieces.append(k), starts.append(a), lengths.append(b - a), sums.append(zlib.crc32(ids[a:b]))
            columns = [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()), *(pa.array(x, pa.int64()) for x in (starts, lengths, sums))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 with the smallest |a x - b|, by the active-set method; few of its values are above 0."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(4 * a.shape[0]):
        gain = np.where(active, -np.inf, a.T @ (b - a @ x))
        if gain.max() <= 1e-9 * max(1.0, np.abs(b).max()):
            break
        active[gain.argmax()] = True
        while True:
            best = np.zeros(len(x))
            best[active] = np.linalg.lstsq(a[:, active], b, rcond=None)[0]
            if best[active].min() > 0:
                break
            down = active & (best <= 0)
            x += np.min(x[down] / np.maximum(x[down] - best[down], 1e-300)) * (best - x)
            active &= x > 1e-12
            x[~active] = 0
            if not active.any():
                break
        x = best if active.any() else x
    return x


def _patterns() -> list[tuple[int, ...]]:
    """Falling sequences of up to MOST_SLOTS length classes that fill a sequence, by the classes' middles."""
    out = []

    def extend(chosen: tuple[int, ...], total: int, slots: int) -> None:
        if len(chosen) == slots - 1:
            if 1 <= total <= (chosen[-1] if chosen else CLASSES):
                out.append((*chosen, total))
            return
        for k in range(min(chosen[-1] if chosen else CLASSES, total - 1), 0, -1):
            extend((*chosen, k), total - k, slots)

    for slots in range(2, MOST_SLOTS + 1):
        extend((), CLASSES + slots // 2, slots)
    return out


class _Plan:
    """Sequences planned so far, equal ones together: the lengths in them, and how many there are."""

    def __init__(self, histogram: np.ndarray):
        self.left, self.capacity = histogram.copy(), len(histogram) - 1
        self.open: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)  # by room

    def add(self, lengths: tuple[int, ...], count: int) -> None:
        self.open[self.capacity - sum(lengths)].append((lengths, count))

    def longest(self, most: int, least: int = 1) -> int:
        found = np.flatnonzero(self.left[least : most + 1]) if most >= least else []
        return least + int(found[-1]) if len(found) else 0

    def fill(self, pattern: tuple[int, ...], repeats: int) -> None:
        width = self.capacity / CLASSES
        while repeats > 0:
            lengths, used = [], np.zeros_like(self.left)
            for k in pattern[:-1]:
                length = self.longest(min(int(k * width), self.capacity - sum(lengths)), int((k - 1) * width) + 1)
                if not length or used[length] == self.left[length]:
                    return
                lengths.append(length)
                used[length] += 1
            last = self.longest(self.capacity - sum(lengths))
            if last < (pattern[-1] - 2) * width or not last:
                return
            lengths.append(last)
            used[last] += 1
            inside = used > 0
            count = min(repeats, int((self.left[inside] // used[inside]).min()))
            if not count:
                return
            self.left -= count * used
            self.add(tuple(lengths), count)
            repeats -= count

    def fit_best(self) -> None:
        for length in range(self.capacity, 0, -1):
            count = int(self.left[length])
            while count:
                room = min((r for r, runs in self.open.items() if r >= length and runs), default=None)
                if room is None:
                    per = self.capacity // length
                    full, rest = divmod(count, per)
                    if full:
                        self.add((length,) * per, full)
                    if rest:
                        self.add((length,) * rest, 1)
                    count = 0
                    break
                lengths, there = self.open[room].pop()
                n = min(count, there)
                if there > n:
                    self.open[room].append((lengths, there - n))
                self.add((*lengths, length), n)
                count -= n
            self.left[length] = 0


def plan_sequences(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Which lengths go together in a sequence, and how many such sequences; histogram[n] counts pieces of length n."""
    plan, capacity = _Plan(histogram.astype(np.int64)), len(histogram) - 1
    classes = -(-np.arange(capacity + 1) * CLASSES // capacity)
    wanted = np.bincount(classes[1:capacity], plan.left[1:capacity], minlength=CLASSES + 1)
    patterns = _patterns()
    uses = np.zeros((CLASSES + 1, len(patterns)))
    for i, pattern in enumerate(patterns):
        np.add.at(uses[:, i], list(pattern), 1)
    repeats = np.floor(least_squares(uses, wanted) + 1e-6).astype(int) if wanted.any() else np.zeros(len(patterns), int)
    for i in sorted(np.flatnonzero(repeats), key=lambda i: patterns[i], reverse=True):
        plan.fill(patterns[i], int(repeats[i]))
    plan.fit_best()
    return [run for runs in plan.open.values() for run in runs]


def _places(plan: list[tuple[tuple[int, ...], int]]) -> dict[str, np.ndarray]:
    """For each length the ranks from which on its pieces go to a run of sequences, and to which offset."""
    rows, taken, sequence = [], defaultdict(int), 0
    for lengths, count in plan:
        offset = 0
        for length in lengths:
            rows.append((length, taken[length], sequence, offset))
            taken[length] += count
            offset += length
        sequence += count
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return {"length": table[:, 0], "rank": table[:, 1], "sequence": table[:, 2], "offset": table[:, 3]}


def place_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Adds sequence_id and offset to pieces that have doc_id, piece and length (1 to `capacity`).

    Sequences are numbered from 0 and hold their pieces without gaps. Equal rows get places of their own.
    """
    counts = pieces.groupBy("length").count().collect()
    histogram = np.zeros(capacity + 1, np.int64)
    for row in counts:
        histogram[row["length"]] = row["count"]
    places = pieces.sparkSession.sparkContext.broadcast(_places(plan_sequences(histogram)))

    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(SALTS)).cast("int"))
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    groups = salted.groupBy("length", "salt").count().select("length", "salt", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "salt").orderBy("doc_id", "piece"))
    ranked = salted.withColumn("rank", within - 1).join(F.broadcast(groups), ["length", "salt"]).withColumn("rank", F.col("rank") + F.col("before"))

    names, step = pieces.columns, 1 << 40

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = places.value
        keys = table["length"] * step + table["rank"]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            at = np.searchsorted(keys, length * step + rank, "right") - 1
            own = [batch.column(c) for c in names]
            yield pa.RecordBatch.from_arrays([*own, pa.array(table["sequence"][at] + rank - table["rank"][at]), pa.array(table["offset"][at])], [*names, "sequence_id", "offset"])

    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")
    return ranked.mapInArrow(run, schema)


def pack_documents(documents: DataFrame, vocabulary: Vocabulary, capacity: int = 2048) -> DataFrame:
    """Tokenizes all documents and packs them into sequences of at most `capacity` tokens.

    Per piece: doc_id, piece, start, length, ids_crc32, sequence_id and offset; see
    `tokenized_pieces` and `place_pieces`. Every row of `documents` is packed, also if it repeats.
    """
    return place_pieces(keep_written(tokenized_pieces(documents, vocabulary, capacity), "pieces"), capacity)
