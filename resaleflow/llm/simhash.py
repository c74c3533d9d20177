"""Groups near copies of documents by the distance of their SimHash fingerprints.

Fingerprints are compared through an inverted index over their bytes by position. If two
differ in at most k bits, at least 8 - k of their 8 bytes agree in place. That guaranteed number
of matches is the index key: a list holds the fingerprints that agree in 8 - k given bytes, so
whoever meets there has reached the count, and only their free bytes are left to verify.
Equal fingerprints are indexed once, and with the default of 2 bits no list can exceed 65,536.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from xxhash import xxh64_intdigest

from resaleflow.llm.components import components
from resaleflow.llm.frames import free_name, keep_written, map_columns, text_key
from resaleflow.llm.text_arrays import TextChunk, chunks

SEED = 42
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_U64 = np.uint64


def _fingerprints(chunk: TextChunk, shingle: int) -> np.ndarray:
    # The words, lower-cased and with one blank after each.
    keep = np.zeros(len(chunk.data) + 1, np.int8)
    keep[chunk.starts] = 1
    keep[chunk.ends + 1] -= 1
    data = _LOWER[chunk.data]
    data[chunk.ends] = 32
    joined = data[np.cumsum(keep[:-1], dtype=np.int8) > 0].tobytes()
    ends = np.cumsum(chunk.ends - chunk.starts + 1) - 1
    starts = ends - (chunk.ends - chunk.starts)
    n = np.where(chunk.n_words > 0, np.maximum(chunk.n_words - shingle + 1, 1), 0)
    filled = np.flatnonzero(n)
    at = np.cumsum(n) - n
    first = np.repeat(chunk.word_at[:-1] - at, n) + np.arange(n.sum())
    last = np.minimum(first + shingle, np.repeat(chunk.word_at[1:], n)) - 1
    hashes = np.fromiter(
        (xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts[first].tolist(), ends[last].tolist(), strict=True)), _U64, len(first)
    )
    out = np.zeros(len(n), _U64)
    if len(filled):
        for low in range(0, 64, 8):  # eight bits at a time keep the arrays small
            bits = np.unpackbits((hashes >> _U64(low)).astype(np.uint8)[:, None], axis=1, bitorder="little")
            most = 2 * np.add.reduceat(bits, at[filled], axis=0, dtype=np.int64) > n[filled, None]
            out[filled] |= np.packbits(most, axis=1, bitorder="little")[:, 0].astype(_U64) << _U64(low)
    return out.view(np.int64)


def add_fingerprints(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """Adds `fingerprint`, the 64 bits of the text's SimHash as a long.

    Words are runs of characters other than ASCII white space, with A to Z lower-cased. Shingles of
    `shingle` words, joined by blanks, are hashed by XXH64; shorter texts are one shingle. A bit is
    set if more than half of the hashes have it. A text without words, or null, has fingerprint 0.
    """

    def run(batch: pa.RecordBatch) -> dict:
        parts = [_fingerprints(chunk, shingle) for chunk in chunks(batch.column("text"))]
        return {"fingerprint": np.concatenate(parts)}

    return map_columns(documents, "fingerprint long", run, ("text",))


def _verify(max_bits: int):
    flips = np.array([sum(1 << b for b in c) for k in range(1, max_bits + 1) for c in combinations(range(8 * max_bits), k)], _U64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Looks up, in each list, every change of up to `max_bits` free bits that makes a fingerprint larger."""
        for batch in batches:
            lists = batch.column("fingerprints")
            sizes = lists.value_lengths().to_numpy()
            if not sizes.sum():
                continue
            prints = lists.flatten().to_numpy().view(_U64)
            free = np.zeros(len(prints), _U64)
            omitted = np.repeat(batch.column("free").to_numpy(), sizes)
            for place in range(max_bits):
                byte = (omitted // 8**place % 8).astype(_U64)
                free |= (prints >> (byte * _U64(8)) & _U64(255)) << _U64(8 * place)
            keys = np.repeat(np.arange(len(sizes)).astype(_U64) << _U64(8 * max_bits), sizes) | free
            order = np.argsort(keys)
            keys, prints = keys[order], prints[order]
            for flip in flips:
                at = np.minimum(np.searchsorted(keys, keys ^ flip), len(keys) - 1)
                hit = (keys[at] == keys ^ flip) & (keys < keys[at])
                if hit.any():
                    yield pa.RecordBatch.from_arrays([pa.array(prints[hit].view(np.int64)), pa.array(prints[at[hit]].view(np.int64))], ["a", "b"])

    return run


def close_fingerprints(fingerprints: DataFrame, max_bits: int = 2) -> DataFrame:
    """All pairs (a, b) of different values of `fingerprint` that differ in at most `max_bits` bits (1 to 3)."""
    frees = [
        F.struct(F.lit(sum(b * 8**i for i, b in enumerate(c))).alias("free"), F.col("fingerprint").bitwiseAND(F.lit(_signed(~sum(255 << 8 * b for b in c)))).alias("rest"))
        for c in combinations(range(8), max_bits)
    ]
    postings = fingerprints.select("fingerprint").distinct().select("fingerprint", F.explode(F.array(*frees)).alias("key"))
    lists = postings.groupBy("key.free", "key.rest").agg(F.collect_list("fingerprint").alias("fingerprints")).where(F.size("fingerprints") > 1)
    return lists.select("free", "fingerprints").mapInArrow(_verify(max_bits), "a long, b long").distinct()


def _signed(x: int) -> int:
    x &= (1 << 64) - 1
    return x - (1 << 64) if x >> 63 else x


def _grouped(documents: DataFrame, shingle: int, max_bits: int) -> DataFrame:
    """Per document: doc_id, text_key, fingerprint and `kept`, the doc_id and text_key of the first document of its group."""
    texts = documents.select("doc_id", text_key().alias("text_key"), "text")
    prints = keep_written(add_fingerprints(texts, shingle), "fingerprints")
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    firsts = prints.groupBy("fingerprint").agg(F.min(place).alias("first"))
    roots = components(close_fingerprints(prints, max_bits))
    rooted = firsts.join(roots, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    groups = rooted.groupBy("root").agg(F.min("first").alias("kept"))
    return prints.join(rooted.join(groups, "root").select("fingerprint", "kept"), "fingerprint")


def near_copies(documents: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Per document: doc_id, fingerprint and component_id, the smallest doc_id of its group.

    Documents are linked if their fingerprints differ in at most `max_bits` bits; a group is all
    that links reach. A document alone has its own id. Texts without words are linked like any
    others. A missing doc_id is no group's id unless the group has no other. Rows that repeat
    are returned as often as they come.
    """
    return _grouped(documents, shingle, max_bits).select("doc_id", "fingerprint", F.col("kept.doc_id").alias("component_id"))


def drop_near_copies(documents: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """The documents without near copies: of each group of `near_copies` the one with the smallest doc_id stays.

    A document without doc_id stays only if its group has none with one. Among different texts with
    the same doc_id, or none, a digest of the text decides. Equal rows are one document.
    """
    own, own_text = free_name(documents, "gone"), free_name(documents, "gone_text")
    copies = _grouped(documents, shingle, max_bits).where("not (doc_id <=> kept.doc_id and text_key = kept.text_key)")
    gone = copies.select(F.col("doc_id").alias(own), F.col("text_key").alias(own_text)).distinct()
    return documents.join(gone, F.col("doc_id").eqNullSafe(F.col(own)) & (text_key() == F.col(own_text)), "left_anti")
