"""Removes word passages that already occurred earlier in a corpus.

Seed and extend: winnowing picks anchors, short word sequences, so densely that any passage of
`min_words` words holds at least one, and the same one wherever the passage stands. Documents
meet on equal anchors; there each match is extended to both sides, by comparing all windows of
`min_words` words around the anchor. Windows that overlap add up to the maximal repeats.

A window is compared by 112 bits of two hashes, its anchor's and its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from resaleflow.llm.frames import free_name, id_key, map_columns, text_key
from resaleflow.llm.text_arrays import TextChunk, chunks, covered, full_windows, mix, span_hashes, window_hashes, word_hashes

ANCHOR_WORDS = 6
#: Windows that one row may hold; one bit of `found` stands for each.
RUN = 16
#: An anchor that often in a sample of about SAMPLE_DOCS documents is common; its windows are spread one by one.
SAMPLE_DOCS, COMMON = 2000, 5
_SEEDS = "anchor long, id long, part long, start int, windows binary, found int"
_U64 = np.uint64


def _sliding_min(x: np.ndarray, size: int) -> np.ndarray:
    step = 1
    while step * 2 <= size:
        x, step = np.minimum(x[:-step], x[step:]), step * 2
    return np.minimum(x[: len(x) - (size - step)], x[size - step :])


def _anchors(words: np.ndarray, firsts: np.ndarray, min_words: int) -> np.ndarray:
    """The anchor of each window: the smallest hash of ANCHOR_WORDS words in it."""
    size = min(ANCHOR_WORDS, min_words)
    return _sliding_min(window_hashes(words, size), min_words - size + 1)[firsts]


def _places(ids: np.ndarray, parts: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One number for each place in the corpus; a document is known by its id and the digest of its text."""
    return mix(mix(ids.view(_U64)) ^ parts.view(_U64)) + starts.astype(_U64)


def _found_before(keys: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Which keys also stand at an earlier place; equal keys must come in the order of their places."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    first = order[np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))]
    out = np.empty(len(keys), bool)
    out[order] = places[first] != places[order]
    return out


def _bits(found: np.ndarray, at: np.ndarray, n: np.ndarray) -> np.ndarray:
    """One integer for each run of windows, with bit k set if its window k was found before."""
    place = np.arange(len(found)) - np.repeat(at, n)
    return np.add.reduceat(found.astype(np.int64) << place, at) if len(at) else np.zeros(0, np.int64)


def _seeds(min_words: int, common: np.ndarray):
    def of_chunk(chunk: TextChunk, ids: np.ndarray, parts: np.ndarray) -> pa.RecordBatch | None:
        firsts = full_windows(chunk, min_words)
        if not len(firsts):
            return None
        words, text = word_hashes(chunk), chunk.text_of_word()[firsts]
        own, anchors = span_hashes(words, firsts, firsts + min_words), _anchors(words, firsts, min_words)
        starts = firsts - chunk.word_at[text]
        # What repeats within the chunk is settled here and need not meet the rest of the corpus.
        places = _places(ids[text], parts[text], starts)
        found = _found_before(own, places)
        hot = np.isin(anchors, common) if len(common) else np.zeros(len(anchors), bool)
        cut = np.ones(len(firsts), bool)
        cut[1:] = (text[1:] != text[:-1]) | (anchors[1:] != anchors[:-1]) | (found[1:] != found[:-1]) | (hot & ~found)[1:]
        since = np.arange(len(cut)) - np.maximum.accumulate(np.where(cut, np.arange(len(cut)), 0))
        at = np.flatnonzero(since % RUN == 0)
        n = np.diff(np.append(at, len(cut)))
        settled = found[at]
        keys = np.where(settled, mix(places[at]), np.where(hot[at], own[at], anchors[at]))
        short = own.view(np.uint8).reshape(-1, 8)[:, 2:][np.repeat(~settled, n)]
        offsets = np.concatenate([[0], np.cumsum(np.where(settled, 0, n) * 6)]).astype(np.int32)
        windows = pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(short))])
        done = np.where(settled, (1 << n) - 1, 0).astype(np.int32)
        return pa.RecordBatch.from_arrays(
            [pa.array(keys.view(np.int64)), pa.array(ids[text[at]]), pa.array(parts[text[at]]), pa.array(starts[at].astype(np.int32)), windows, pa.array(done)],
            ["anchor", "id", "part", "start", "windows", "found"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by([("id", "ascending"), ("part", "ascending")])
            ids, parts = (batch.column(c).to_numpy() for c in ("id", "part"))
            for chunk in chunks(batch.column("text")):
                out = of_chunk(chunk, ids[chunk.rows], parts[chunk.rows])
                if out is not None:
                    yield out

    return run


def _extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come by anchor, then by place. Only one anchor's windows, and where each stood first, are remembered."""
    open_anchor, seen, seen_at = None, np.zeros(0, _U64), np.zeros(0, _U64)
    for batch in batches:
        if not batch.num_rows:
            continue
        anchors, ids, parts, starts, done = (batch.column(c).to_numpy() for c in ("anchor", "id", "part", "start", "found"))
        windows = batch.column("windows").cast(pa.large_binary())
        offsets = np.frombuffer(windows.buffers()[1], np.int64, len(windows) + 1, windows.offset * 8)
        n = np.diff(offsets) // 6
        wide = np.zeros((int(n.sum()), 8), np.uint8)
        if len(wide):
            wide[:, 2:] = np.frombuffer(windows.buffers()[2], np.uint8, len(wide) * 6, int(offsets[0])).reshape(-1, 6)
        keys = mix(wide.view(_U64).ravel() ^ mix(np.repeat(anchors, n).view(_U64)))
        places = np.repeat(_places(ids, parts, starts) - (np.cumsum(n) - n).astype(_U64), n) + np.arange(len(keys)).astype(_U64)
        found = _found_before(keys, places)
        if anchors[0] == open_anchor and len(seen):
            at = np.minimum(np.searchsorted(seen, keys), len(seen) - 1)
            found = np.where(seen[at] == keys, seen_at[at] != places, found)
        filled = np.flatnonzero(n)
        bits = done.astype(np.int64)
        bits[filled] |= _bits(found, (np.cumsum(n) - n)[filled], n[filled])
        last = np.repeat(anchors == anchors[-1], n)
        known = (seen, seen_at) if anchors[-1] == open_anchor else (seen[:0], seen_at[:0])
        seen, first = np.unique(np.concatenate([known[0], keys[last]]), return_index=True)
        seen_at = np.concatenate([known[1], places[last]])[first]
        open_anchor = anchors[-1]
        hit = bits != 0
        yield pa.RecordBatch.from_arrays([pa.array(ids[hit]), pa.array(parts[hit]), pa.array(starts[hit].astype(np.int64) << RUN | bits[hit])], ["id", "part", "run"])


def _common_anchors(texts: DataFrame, min_words: int) -> np.ndarray:
    """Anchors so frequent that one task should not get all their rows, from a bounded sample.

    The list only decides how rows are spread over tasks, never what counts as a repeat.
    """
    share = min(1.0, SAMPLE_DOCS / max(1, texts.count()))
    some = texts.where(F.pmod(F.xxhash64("id", "part"), F.lit(1_000_000)) < int(share * 1_000_000) + 1)
    seeds = some.mapInArrow(_seeds(min_words, np.zeros(0, _U64)), _SEEDS).where("found = 0")
    rows = seeds.groupBy("anchor").count().where(F.col("count") >= COMMON).orderBy(F.desc("count")).limit(10_000).collect()
    return np.array([r["anchor"] for r in rows], np.int64).view(_U64)


def repeated_runs(documents: DataFrame, min_words: int = 20) -> DataFrame:
    """Per document, known by `id` and `part`, the digest of its text, the windows that occurred earlier, as `runs`.

    A run holds the number of its first window's first word, shifted left by 16 bits, and one bit
    for each of up to 16 windows in a row, set if that window repeats an earlier one.
    """
    texts = documents.select(id_key().alias("id"), text_key().alias("part"), "text").where("text is not null")
    seeds = texts.mapInArrow(_seeds(min_words, _common_anchors(texts, min_words)), _SEEDS)
    met = seeds.repartition("anchor").sortWithinPartitions("anchor", "id", "part", "start")
    return met.mapInArrow(_extend, "id long, part long, run long").groupBy("id", "part").agg(F.collect_list("run").alias("runs"))


def _cut(min_words: int, runs_name: str, counts: tuple[str, str]):
    def run(batch: pa.RecordBatch) -> dict:
        runs = batch.column(runs_name)
        texts, words, removed = [], [], []
        for chunk in chunks(batch.column("text")):
            own = runs[chunk.rows.start : chunk.rows.stop]
            sizes = own.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            values = own.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            first = np.repeat(chunk.word_at[:-1], sizes) + (values >> RUN)
            final = np.repeat(chunk.word_at[1:], sizes) - min_words  # no window reaches into the next text
            starts = [first[(values >> k & 1 == 1) & (first + k <= final)] + k for k in range(RUN)]
            gone = covered(len(chunk.starts), np.concatenate(starts).astype(np.int64), min_words)
            total = np.concatenate([[0], np.cumsum(gone)])
            removed.append(np.diff(total[chunk.word_at]))
            words.append(chunk.n_words)
            until = np.append(chunk.starts[1:], len(chunk.data))  # a word goes with the blanks after it
            ends = chunk.text_at[1:][chunk.text_of_word()] - 1
            edges = np.zeros(len(chunk.data) + 1, np.int8)
            np.add.at(edges, chunk.starts[gone], 1)
            np.add.at(edges, np.minimum(until, ends)[gone], -1)
            stay = np.cumsum(edges[:-1], dtype=np.int8) == 0
            stay[chunk.text_at[1:] - 1] = False
            at = np.concatenate([[0], np.cumsum(stay)])[chunk.text_at].astype(np.int64)
            texts.append(pa.Array.from_buffers(pa.large_string(), len(at) - 1, [None, pa.py_buffer(at), pa.py_buffer(chunk.data[stay])]))
        text = pa.chunked_array(texts).combine_chunks().cast(pa.string())
        missing = batch.column("text").is_null()
        return {"text": pa.compute.if_else(missing, pa.scalar(None, pa.string()), text), counts[0]: np.concatenate(words).astype(np.int64), counts[1]: np.concatenate(removed).astype(np.int64)}

    return run


def remove_repeats(documents: DataFrame, min_words: int = 20, counts: tuple[str, str] = ("n_words", "n_removed")) -> DataFrame:
    """The documents without the words of passages that occurred earlier.

    A word is the longest run of characters other than ASCII white space. A word goes if it lies in
    a window of `min_words` words whose sequence also starts earlier: in a document with a smaller
    doc_id, or further up in the same one. Windows are judged on the texts as given. Blanks after
    a removed word go with it; all other characters stay.

    `text` is replaced; the numbers of words before and of words removed are added under the names
    in `counts`, or replace columns of these names.
    A null text stays null and has no words. Rows without doc_id come first. Equal rows are one
    document and get equal results; rows with different texts that share a doc_id, or have none, are
    documents of their own, in the order of a digest of their texts. No document is dropped.
    """
    runs, key, part, own, own_part = (free_name(documents, n) for n in ("runs", "key", "part", "own_key", "own_part"))
    found = repeated_runs(documents, min_words).select(F.col("id").alias(key), F.col("part").alias(part), F.col("runs").alias(runs))
    keyed = documents.withColumns({own: id_key(), own_part: text_key()})
    with_runs = keyed.join(found, (F.col(own) == F.col(key)) & (F.col(own_part) == F.col(part)), "left")
    return map_columns(with_runs, f"text string, `{counts[0]}` long, `{counts[1]}` long", _cut(min_words, runs, counts), (runs, key, part, own, own_part))
