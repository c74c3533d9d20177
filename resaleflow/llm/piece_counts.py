"""Counts the word pieces of texts without building the pieces.

A word is split greedily: the longest piece of the vocabulary that it starts with, then the same
for the rest. A trie of the vocabulary with failure links does that in one pass. Where no
piece goes on, the links say where matching resumes, and a precomputed number says how many
pieces are finished by then; both are folded into one table with an entry for each
node and byte.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from resaleflow.llm.frames import map_columns
from resaleflow.llm.text_arrays import TextChunk, chunks


class PieceAutomaton:
    """`table[node * 256 + byte]` is the next node times 256 plus the number of finished pieces; `ends` counts what is open."""

    def __init__(self, pieces: list[bytes]):
        nodes: dict[bytes, set[int]] = {b"": set(range(256))}  # inner nodes and the bytes that go on
        for piece in pieces:
            if len(piece) > 255:
                raise ValueError("pieces can have 255 bytes at most")
            for n in range(1, len(piece)):
                nodes.setdefault(piece[:n], set()).add(piece[n])
        whole = set(pieces) | {bytes([b]) for b in range(256)}
        order = sorted(nodes, key=len)
        number = {node: i for i, node in enumerate(order)}
        self.table = np.zeros((len(order), 256), np.int32)
        link, popped = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64)
        self.ends = np.zeros(len(order), np.int64)
        for i, node in enumerate(order):
            if node in whole:
                popped[i] = 1
            elif node:
                at = self.table[link[parent := number[node[:-1]]], node[-1]]
                link[i], popped[i] = at >> 8, popped[parent] + (at & 255)
            self.ends[i] = popped[i] + self.ends[link[i]] if i else 0
            if i:
                self.table[i] = self.table[link[i]] + popped[i]
            for byte in nodes[node]:
                child = node + bytes([byte])
                self.table[i, byte] = number[child] << 8 if child in number else 1  # a piece that nothing prolongs is finished
        self.table = self.table.ravel()

    def count(self, chunk: TextChunk, first: bytes) -> np.ndarray:
        """Pieces of each word of the chunk, with `first` put before it."""
        lengths = chunk.ends - chunk.starts
        order = np.argsort(-lengths, kind="stable")
        starts, longest = chunk.starts[order], lengths.max(initial=0)
        active = len(lengths) - np.cumsum(np.bincount(lengths, minlength=longest + 1))
        state, opened = 0, 0
        for byte in first:
            at = int(self.table[state + byte])
            state, opened = at & ~255, opened + (at & 255)
        states, counts = np.full(len(lengths), state, np.int32), np.full(len(lengths), opened, np.int64)
        for step in range(longest):
            k = active[step]
            found = self.table[states[:k] + chunk.data[starts[:k] + step]]
            counts[:k] += found & 255
            states[:k] = found & ~255
        out = np.empty(len(lengths), np.int64)
        out[order] = counts + self.ends[states >> 8]
        return out


def count_pieces(documents: DataFrame, pieces: list[bytes], word_start: bytes = b" ") -> DataFrame:
    """Adds n_words and n_pieces, in place of columns of that name; the text itself is not returned.

    Words are runs of characters other than ASCII white space. Each is split greedily with
    `word_start` before it, which is how vocabularies mark pieces that begin a word. A byte that
    no piece starts with is a piece. A null or empty text has none. No row is dropped or merged.
    """
    shared = documents.sparkSession.sparkContext.broadcast(PieceAutomaton(pieces))

    def run(batch: pa.RecordBatch) -> dict:
        words, found = [], []
        for chunk in chunks(batch.column("text")):
            total = np.concatenate([[0], np.cumsum(shared.value.count(chunk, word_start))])
            words.append(chunk.n_words)
            found.append(np.diff(total[chunk.word_at]))
        return {"n_words": np.concatenate(words).astype(np.int64), "n_pieces": np.concatenate(found)}

    return map_columns(documents, "n_words long, n_pieces long", run, ("text",))
