"""Hard negatives against a comparison of all anchors with all rows."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from resaleflow.llm import hard_negatives
from resaleflow.llm.hard_negatives import CoverTree, mine_hard_negatives
from tests.conftest import data_dir

SCHEMA = "vec_id long, label int, embedding array<float>, id string, vector string, tree string, wanted string"


def plain(rows: list[tuple], every: int) -> set[tuple]:
    used = {}
    for vec_id, label, vector, *_ in sorted((r for r in rows if None not in r[:3]), key=lambda r: (r[0], r[1])):
        if all(x is not None and math.isfinite(x) for x in vector):
            used.setdefault(vec_id, (label, [math.floor(256 * float(np.float32(x))) for x in vector]))
    out = set()
    for anchor in (i for i in used if i % every == 0):
        label, vector = used[anchor]
        scores = sorted((-sum(a * b for a, b in zip(vector, v)), i, l) for i, (l, v) in used.items() if i != anchor)
        for p, positive, _ in [s for s in scores if s[2] == label][:5]:
            hard = [s for s in scores if s[2] != label and -30 * p <= -100 * s[0] <= -90 * p][:10]
            out |= {(anchor, positive, k, i, -p, -n) for k, (n, i, _) in enumerate(hard, 1)}
    return out


def rows(n: int) -> list[tuple]:
    rng, centres = random.Random(4), np.random.default_rng(4).normal(size=(12, 8))
    near = lambda i: [float(x) + rng.gauss(0, 0.1) for x in centres[i]]
    out = [(i, i % 4, near(i % 12) if i % 3 else [round(rng.gauss(0, 1), 1) for _ in range(8)]) for i in range(n)]
    out += [(n + i, i % 4, near(0)) for i in range(n // 2)] + [(2 * n + i, i % 3, out[1][2]) for i in range(60)]
    out += [(10**9, None, near(1)), (10**9 + 10, 1, None), (None, 1, near(1)), (10**9 + 20, 1, [1.0, None]), (10**9 + 30, 2, [float("nan")] * 8)]
    out += [(10**9 + 40, 2, [float("inf")] * 8), (10**9 + 50, 3, []), (10**9 + 60, 1, [2.0]), (10**9 + 70, 1, [0.0] * 8), (10**9 + 80, 77, near(2))]
    out += [out[20], out[20], (40, 9, near(3))]
    return [(*r, "clash", "clash", "clash", "clash") for r in out]


def test_negatives_are_those_of_a_full_comparison(spark, monkeypatch):
    data = rows(700)
    frame = spark.createDataFrame(data, SCHEMA).repartition(3)
    expected = plain(data, 10)
    for tree_rows, anchors, together in ((20_000, 10_000, 256), (300, 50, 7)):
        monkeypatch.setattr(hard_negatives, "TREE_ROWS", tree_rows)
        monkeypatch.setattr(hard_negatives, "TASK_ANCHORS", anchors)
        monkeypatch.setattr(hard_negatives, "TOGETHER", together)
        got = mine_hard_negatives(frame, F.col("vec_id") % 10 == 0).collect()
        assert len(got) == len(expected) and {tuple(r) for r in got} == expected
    assert mine_hard_negatives(frame.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_given_vectors(spark):
    frame = spark.read.parquet(f"{data_dir('sf0.01')}/embeddings.parquet")
    data = [(r.vec_id, r.label, r.embedding) for r in frame.collect()]
    assert {tuple(r) for r in mine_hard_negatives(frame, F.col("vec_id") % 100 == 0).collect()} == plain(data, 100)


def test_nodes_cover_what_is_below_them():
    vectors = np.random.default_rng(5).normal(size=(3000, 6))
    tree = CoverTree(vectors)
    scaled = vectors / tree.length
    sphere = np.column_stack([scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))])
    for k in range(len(tree.first)):
        own = tree.order[tree.first[k] : tree.last[k]]
        assert (np.arccos(np.clip(sphere[own] @ sphere[tree.centre[k]], -1, 1)) <= tree.angle[k] + 1e-9).all()
        if k:
            assert tree.angle[k] <= hard_negatives.SHRINK * tree.angle[tree.parent[k]] + 1e-6
    leaves = np.flatnonzero(tree.leaf)
    assert sorted(np.concatenate([tree.order[tree.first[k] : tree.last[k]] for k in leaves]).tolist()) == list(range(3000))


def test_scattered_vectors_are_compared_in_blocks():
    # Hardly any two of these are close to each other.
    tree = CoverTree(np.random.default_rng(6).normal(size=(3000, 64)))
    assert len(tree.first) < 3000 / 8
    rows = [tree.order[begin:end] for _, begin, end in tree.blocks]
    assert sorted(np.concatenate(rows).tolist()) == list(range(3000)) and max(map(len, rows)) <= hard_negatives.BLOCK_ROWS
