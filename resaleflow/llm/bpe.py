"""Encodes texts with byte-pair merges, and decodes ids.

A word starts as its bytes. Of all neighbours that the vocabulary can merge, the pair with the
lowest rank goes first, of equal ones the leftmost, until none is left. A segment tree over the
ranks of neighbouring pairs has the next merge at its root; a merge changes three pairs, and so
three paths of the tree. That keeps words of millions of letters cheap.
"""

from __future__ import annotations

import json
import re
import sys
import unicodedata
from array import array
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from resaleflow.llm.frames import map_columns
from resaleflow.llm.packing import byte_of_char

#: A Python worker remembers the ids of that many words, none of them longer than so many letters.
REMEMBERED_WORDS, REMEMBERED_LETTERS = 700_000, 64
#: A node of the segment tree has the least of that many below it.
FAN_OUT = 16
_NO_PAIR = 1 << 50


def _packed(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()


class PairMerger:
    """The merges of a vocabulary file (`tokenizer.json` form, with a suffix that marks the end of a word)."""

    def __init__(self, content: dict):
        model = content["model"]
        ids, suffix, byte_of = model["vocab"], model["end_of_word_suffix"], byte_of_char()
        self.inner = {b: ids[c] for c, b in byte_of.items()}
        self.last = {b: ids[c + suffix] for c, b in byte_of.items()}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        pairs = [(ids[a], ids[b], ids[a + b]) for a, b in pairs]
        self.ranks = {(a, b): rank for rank, (a, b, _) in enumerate(pairs)}
        self.merged = [c for *_, c in pairs]

    def encode(self, word: bytes) -> list[int]:
        """The ids of a word that isn't empty."""
        symbols, n, ranks = [self.inner[b] for b in word], len(word), self.ranks
        symbols[-1] = self.last[word[-1]]
        # A leaf is rank * n + place of a pair, so that the least of all is the leftmost pair of lowest rank.
        leaves = [ranks.get(pair, _NO_PAIR) * n + i for i, pair in enumerate(zip(symbols, symbols[1:]))]
        # Place n stands for what is beyond either end; nothing can be merged with it.
        symbols.append(-1)
        leaves += [_NO_PAIR, _NO_PAIR]
        levels = [leaves]
        while len(levels[-1]) > FAN_OUT:
            levels.append([min(levels[-1][i : i + FAN_OUT]) for i in range(0, len(levels[-1]), FAN_OUT)])
        after, before = list(range(1, n + 1)), [n, *range(n)]
        while (least := min(levels[-1])) < _NO_PAIR:
            rank, place = divmod(least, n)
            gone, left = after[place], before[place]
            after[place] = right = after[gone]
            before[right] = place
            symbols[place], symbols[gone] = self.merged[rank], -1
            leaves[gone] = _NO_PAIR
            leaves[place] = ranks.get((symbols[place], symbols[right]), _NO_PAIR) * n + place
            leaves[left] = ranks.get((symbols[left], symbols[place]), _NO_PAIR) * n + left
            changed = {left, place, gone} if len(levels) > 1 else ()
            for below, above in zip(levels, levels[1:]):
                changed = {i // FAN_OUT for i in changed}
                for i in changed:
                    above[i] = min(below[i * FAN_OUT : (i + 1) * FAN_OUT])
        return [s for s in symbols if s >= 0]


def _unsettled() -> str:
    """Characters that Python may class otherwise than the library does: separators of data, and those without a meaning yet."""
    ranges = []
    for unassigned, group in groupby(range(sys.maxunicode + 1), lambda c: unicodedata.category(chr(c)) == "Cn"):
        if unassigned:
            places = list(group)
            ranges.append(f"\\U{places[0]:08x}-\\U{places[-1]:08x}")
    return f"[\x1c-\x1f{''.join(ranges)}]"


class Encoder(dict[str, bytes]):
    """The ids of words between white space, as 32-bit numbers, worked out when they are first asked for; and of whole texts."""

    def __init__(self, file: str):
        content = json.loads(file)
        self.merger, self.library = PairMerger(content), Tokenizer.from_str(file)
        self.special = {t["content"]: _packed([t["id"]]) for t in content["added_tokens"]}
        self.special_in = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")
        self.parts_in = regex.compile(content["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.unsettled = re.compile(_unsettled())

    def __missing__(self, word: str) -> bytes:
        parts = self.parts_in.findall(word)
        ids = _packed(self.merger.encode(word.encode())) if parts == [word] else b"".join(map(self.__getitem__, parts))
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        if len(word) <= REMEMBERED_LETTERS:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if self.special_in.search(text):
            ids, at = [], 0
            for found in self.special_in.finditer(text):
                ids += self.encode(text[at : found.start()]), self.special[found[0]]
                at = found.end()
            return b"".join([*ids, self.encode(text[at:])])
        if self.unsettled.search("".join(set(text))):
            text = self.library.normalizer.normalize_str(text)
            parts = self.library.pre_tokenizer.pre_tokenize_str(text)
            return b"".join(_packed(self.merger.encode(text[a:b].encode())) for _, (a, b) in parts)
        # lower() alone has another sigma for word ends.
        words = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower().split()
        return b"".join(map(self.__getitem__, words))


_encoders: dict[int, Encoder] = {}


def _encoder(file: str) -> Encoder:
    """One for each vocabulary and Python worker, so that its words stay known from batch to batch."""
    if hash(file) not in _encoders:
        _encoders.clear()
        _encoders[hash(file)] = Encoder(file)
    return _encoders[hash(file)]


def encode_texts(documents: DataFrame, path: str) -> DataFrame:
    """Adds `ids`, the token ids of the whole text, in place of a column of that name.

    `path` is a vocabulary file of the `tokenizers` library with marked word ends, whose texts are
    put in lower case; the ids are the ones that library gives without added special tokens. Strings
    of special tokens within a text get their own id. A null or empty text, or one of white space,
    has an empty list. No row is dropped or merged, and other columns stay as they are.
    """
    with open(path, encoding="utf-8") as source:
        shared = documents.sparkSession.sparkContext.broadcast(source.read())

    def run(batch: pa.RecordBatch) -> dict:
        encoder = _encoder(shared.value)
        ids = [encoder.encode(text.as_py() or "") for text in batch.column("text")]
        offsets = np.cumsum([0, *map(len, ids)]) // 4
        return {"ids": pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(np.frombuffer(b"".join(ids), np.int32)))}

    return map_columns(documents, "ids array<int>", run)


def decode_ids(encoded: DataFrame, path: str) -> DataFrame:
    """Adds `decoded`, the vocabulary's strings for `ids` joined by blanks, in place of a column of that name.

    The strings are as the file has them, with their marks of word ends, as the file names no decoder.
    Ids that the vocabulary doesn't have, and nulls, are left out. A null list is an empty one.
    """
    with open(path, encoding="utf-8") as source:
        content = json.load(source)
    tokens = {**{i: t for t, i in content["model"]["vocab"].items()}, **{t["id"]: t["content"] for t in content["added_tokens"]}}
    shared = encoded.sparkSession.sparkContext.broadcast(pa.array([tokens.get(i) for i in range(max(tokens) + 1)], pa.large_string()))

    def run(batch: pa.RecordBatch) -> dict:
        lists = pc.fill_null(batch.column("ids"), [])
        ids, known = lists.flatten(), shared.value
        strings = known.take(pc.if_else(pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(known))), ids, None))
        kept = np.concatenate([[0], np.cumsum(np.array(strings.is_valid()))])[np.concatenate([[0], np.cumsum(pc.list_value_length(lists))])]
        joined = pa.ListArray.from_arrays(pa.array(kept.astype(np.int32)), strings.drop_null())
        return {"decoded": pc.binary_join(joined, pa.scalar(" ", pa.large_string())).cast(pa.string())}

    return map_columns(encoded, "decoded string", run)
