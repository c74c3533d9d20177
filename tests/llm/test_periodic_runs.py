"""Periodic runs against a search through all periods."""

from __future__ import annotations

import hashlib
import random

from resaleflow.llm.periodic_runs import find_runs, runs_digest
from tests.llm import texts


def runs_of(words: list[str], min_words: int = 6, min_repeats: int = 4) -> list[tuple[int, int, int]]:
    """Every stretch whose words agree with those a period further on, by trying all periods; the smallest period of a stretch counts."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(min_words, min_repeats * period):
                found.setdefault((start, end - start + period), period)
            start = max(end, start + 1)
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def repetitive_rows(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    out = []
    for i in range(300):
        words = rng.choices("ab" if i % 3 else "abcdefghijkl", k=rng.choice([0, 5, 6, 7, 40, 90]))
        at, period = rng.randint(0, len(words)), rng.randint(1, 9)
        again = words[at : at + period] or ["z"]
        words[at:at] = again * rng.randint(0, 9) + again[: rng.randint(0, period)]
        out.append((1000 + i, rng.choice([" ", "\n", " \t "]).join(words), *[None] * 5))
    return out


def test_runs_are_those_found_by_trying_all_periods(spark):
    data = [*texts.rows(), *repetitive_rows(7), (None, "a " * 9, *[None] * 5), (1000, "x y " * 8, *[None] * 5), (5000, "b " * 70_000, *[None] * 5)]
    rows = find_runs(texts.frame(spark, data)).collect()
    assert sorted(str(r.score) for r in rows) == sorted(str(d[4]) for d in data)
    expected = []
    for doc_id, text, *_ in data:
        words = texts.words(text)
        runs = [(0, 70_000, 1)] if doc_id == 5000 else runs_of(words) if len(words) < 1000 else []
        expected.append((str(doc_id), runs, collapsed(words, runs)))
    got = [(str(r.doc_id), [tuple(x) for x in r.runs], r.collapsed) for r in rows]
    assert sorted(got) == sorted(expected)
    assert sum(len(runs) for _, runs, _ in expected) > 200
    assert find_runs(texts.frame(spark, [])).count() == 0


def test_digests_are_of_all_runs_and_of_the_collapsed_text(spark):
    data = repetitive_rows(8)
    rows = {r.doc_id: r for r in runs_digest(texts.frame(spark, data)).collect()}
    for doc_id, text, *_ in data:
        words, row = texts.words(text), rows[doc_id]
        runs = runs_of(words)
        start, length, period = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None, None, None))
        assert (row.n_runs, row.start, row.length, row.period) == (len(runs), start, length, period)
        assert row.exponent_milli == (1000 * length // period if runs else None)
        assert row.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(collapsed(words, runs).encode()).hexdigest()
