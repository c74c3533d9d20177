"""Tells the language of texts by cross-parsing them with labelled text.

A suffix automaton of a language's sample knows every sequence of characters in it. A text is
parsed into phrases, each the longest match with the sample; foreign text falls into more and
shorter phrases. The language that needs the fewest phrases, normalised for the size of its
sample, wins. Automata are tables, so that a task parses thousands of stretches of text in step.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from resaleflow.llm.frames import free_name, map_columns
from resaleflow.llm.text_arrays import TextChunk, chunks

UNKNOWN = "und"
#: Of each language that many labelled texts are taken at most, and so many of their characters altogether.
SAMPLE_TEXTS, SAMPLE_CHARS = 64, 48_000
#: A text gives its share of the sample in that many stretches.
STRETCHES = 5
#: Texts are parsed in stretches of that length side by side; a stretch begins a new phrase.
STRETCH = 1024

_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


def _letters(chunk: TextChunk) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of letters, with one blank for all that stands between words, and where each text begins."""
    letter = _LETTERS[chunk.data]
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    return np.where(letter, chunk.data, 32)[keep].astype(np.uint8), np.concatenate([[0], np.cumsum(keep)])[chunk.text_at]


def _suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """The transitions of each state; state 0 is the start, and every substring of the text has a path from it."""
    steps, links, lengths, last = [{}], [-1], [0], 0
    for c in text:
        new = len(steps)
        steps.append({}), links.append(0), lengths.append(lengths[last] + 1)
        p = last
        while p >= 0 and c not in steps[p]:
            steps[p][c] = new
            p = links[p]
        if p >= 0:
            q = steps[p][c]
            if lengths[q] != lengths[p] + 1:
                copy = len(steps)
                steps.append(dict(steps[q])), links.append(links[q]), lengths.append(lengths[p] + 1)
                links[q] = copy
                while p >= 0 and steps[p].get(c) == q:
                    steps[p][c] = copy
                    p = links[p]
                q = copy
            links[new] = q
        last = new
    return steps


class LanguageModel:
    """Automata of all languages in one table; an entry below 0 starts a new phrase."""

    def __init__(self, samples: dict[str, bytes]):
        self.languages = sorted(samples)
        used = sorted(set(b"".join(samples.values())))
        self.classes = np.zeros(256, np.int32)  # 0: past the end of a text, 1: unseen
        self.classes[:] = 1
        self.classes[used] = np.arange(2, len(used) + 2)
        self.width = len(used) + 2
        tables, self.starts, at = [np.zeros(self.width, np.int32)], [], self.width  # so that no state has number 0
        for language in self.languages:
            steps = _suffix_automaton(samples[language])
            own = np.zeros((len(steps), self.width), np.int32)
            states = np.repeat(np.arange(len(steps)), [len(s) for s in steps])
            symbols = self.classes[np.array([c for s in steps for c in s], int)]
            own[states, symbols] = (np.array([t for s in steps for t in s.values()], np.int64) * self.width + at).astype(np.int32)
            own = np.where(own > 0, own, -np.where(own[0] > 0, own[0], at)[None, :])
            own[:, 0] = np.arange(len(steps)) * self.width + at
            tables.append(own.ravel())
            self.starts.append(at)
            at += own.size
        self.table = np.concatenate(tables)
        self.weights = np.array([np.log(len(samples[x]) + 2) for x in self.languages])

    def phrases(self, data: np.ndarray, text_at: np.ndarray) -> np.ndarray:
        """How many phrases each text needs, by language."""
        sizes = np.diff(text_at)
        n = -(-sizes // STRETCH)
        text = np.repeat(np.arange(len(sizes)), n)
        starts = text_at[text] + (np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)) * STRETCH
        lengths = np.minimum(text_at[text + 1] - starts, STRETCH)
        order = np.argsort(-lengths, kind="stable")
        starts, lengths, text = starts[order], lengths[order], text[order]
        symbols = self.classes[data]
        state = np.repeat(np.array(self.starts, np.int32)[:, None], len(starts), axis=1)
        count = np.ones(state.shape, np.int32)
        active = np.searchsorted(-lengths, -np.arange(1, lengths.max(initial=0) + 1), "right")
        for step, k in enumerate(active):
            found = self.table[state[:, :k] + symbols[starts[:k] + step]]
            new = found < 0
            count[:, :k] += new
            np.abs(found, out=found)
            state[:, :k] = found
        total = np.zeros((len(self.languages), len(sizes)), np.int64)
        for i, row in enumerate(count):
            total[i] = np.bincount(text, row, minlength=len(sizes))
        return total


def learn(documents: DataFrame, sample_texts: int = SAMPLE_TEXTS, sample_chars: int = SAMPLE_CHARS) -> LanguageModel:
    """Learns each non-null value of `lang` from a bounded sample of its texts, chosen by a hash of doc_id.

    Every text of the sample gives the same number of characters, in stretches from all its parts, or is
    taken whole if it has no more. The size of the sample is the only limit; texts to be judged are
    always parsed whole. Other columns don't matter; rows without doc_id, lang or text teach nothing.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    some = documents.where("lang is not null and doc_id is not null and length(text) > 0").select("doc_id", "lang")
    some = some.withColumn("place", F.row_number().over(order)).where(F.col("place") <= sample_texts).select("doc_id", "lang")
    size, length = sample_chars // sample_texts // STRETCHES, F.char_length("text")
    begins = [F.floor((length - size) * i / (STRETCHES - 1)).cast("int") + 1 for i in range(STRETCHES)]
    spread = F.concat_ws(" ", *[F.substr("text", begin, F.lit(size)) for begin in begins])
    taken = F.when(length <= size * STRETCHES, F.col("text")).otherwise(spread)
    texts = documents.select("doc_id", "lang", F.lower(taken).alias("text"))
    rows = texts.join(F.broadcast(some), ["doc_id", "lang"]).orderBy("lang", "doc_id", "text").collect()
    samples: dict[str, bytes] = {}
    for row in rows:
        for chunk in chunks(pa.array([row["text"]])):
            samples[row["lang"]] = samples.get(row["lang"], b"") + _letters(chunk)[0].tobytes()
    return LanguageModel({k: v for k, v in samples.items() if v})


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Adds lang_pred, one of the model's languages, and score (0 to 1), in place of columns of that name.

    Case, digits, punctuation and blanks don't matter. Each phrase that another language needs more
    makes it e times less likely; `score` is the winner's share. Equal counts go to the first
    language by name. A null text, or one without a letter, is `und` with score 0, as is every
    text if the model has learned no language. No row is dropped or merged.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    lower = free_name(documents, "lower_text")

    def run(batch: pa.RecordBatch) -> dict:
        model, found, scores = shared.value, [], []
        for chunk in chunks(batch.column(lower)):
            phrases = model.phrases(*_letters(chunk)) if model.languages else np.zeros((1, chunk.rows.stop - chunk.rows.start))
            cost = phrases * (model.weights / model.weights.max())[:, None] if model.languages else phrases
            found.append(cost.argmin(axis=0))
            scores.append(1 / np.exp(np.maximum(cost.min(axis=0) - cost, -700)).sum(axis=0))
        known = ~np.array(batch.column(lower).is_null()) & bool(model.languages)
        names = np.array([*model.languages, UNKNOWN], object)
        return {"lang_pred": names[np.where(known, np.concatenate(found), -1)], "score": np.where(known, np.concatenate(scores), 0.0)}

    with_lower = documents.withColumn(lower, F.when(F.col("text").rlike(r"\p{L}"), F.lower("text")))
    return map_columns(with_lower, "lang_pred string, score double", run, ("text", lower))
