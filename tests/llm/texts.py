"""Made-up documents with odd rows, and plain word rules to compare the operators with."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id long, text string, lang string, n_words string, score string, id string, runs string"


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def rows(seed: int = 1) -> list[tuple]:
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 6))) for _ in range(300)] + ["Ünü", "日本", "x|<#"]
    fresh = lambda n: " ".join(rng.choices(vocabulary, k=n))
    shared, copy = fresh(60), fresh(150)
    texts = [fresh(rng.randint(1, 200)) for _ in range(40)]
    texts += [f"{fresh(30)}\n{shared}\t{fresh(25)}" for _ in range(6)] + [copy] * 5 + [copy + " more", copy.upper()]
    texts += ["a b " * 40, "same line\n" * 12, fresh(20_000), "", " \n\t ", None, "x" * 5000, f"{shared} {shared}"]
    rng.shuffle(texts)
    return [(i, t, "en", "clash", "clash", "clash", "clash") for i, t in enumerate(texts)]


def frame(spark, data: list[tuple] | None = None):
    return spark.createDataFrame(rows() if data is None else data, SCHEMA).repartition(3)
