"""Repeated passages and near copies, against brute force."""

from __future__ import annotations

import xxhash

from resaleflow.llm.components import components
from resaleflow.llm.simhash import drop_near_copies, near_copies
from resaleflow.llm.substrings import remove_repeats
from tests.llm import texts


def _kept_words(rows, size):
    seen, out = set(), {}
    for doc_id, text in sorted((r[0], r[1]) for r in rows if r[1] is not None):
        own = texts.words(text)
        gone = [False] * len(own)
        for i in range(len(own) - size + 1):
            if (window := tuple(own[i : i + size])) in seen:
                gone[i : i + size] = [True] * size
            seen.add(window)
        out[doc_id] = [w for w, g in zip(own, gone, strict=True) if not g]
    return out


def test_removes_exactly_the_passages_that_occurred_before(spark):
    data = texts.rows()
    want = _kept_words(data, 20)
    got = remove_repeats(texts.frame(spark), 20).collect()
    assert len(got) == len(data)
    for row in got:
        assert texts.words(row.text) == want.get(row.doc_id, [])
        assert row.n_words - row.n_removed == len(want.get(row.doc_id, []))
        assert row.score == row.id == row.runs == "clash"
    assert sum(r.n_removed for r in got) > 500
    assert next(r for r in got if r.doc_id == next(d[0] for d in data if d[1] is None)).text is None


def test_equal_rows_and_missing_ids_in_repeats(spark):
    text = " ".join(f"w{i}" for i in range(30))
    data = [(1, text)] * 2 + [(None, text[:100])]
    got = {(r.doc_id, r.n_removed) for r in remove_repeats(spark.createDataFrame(data, "doc_id long, text string")).collect()}
    assert got == {(None, 0), (1, len(texts.words(text[:100])) - (0 if text[100] == " " else 1))}
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_rows_without_or_with_a_shared_id_lose_only_their_own_repeats(spark):
    fresh = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    shared = fresh("s", 30)
    data = [(1, shared), (5, f"{fresh('a', 60)} {shared}"), (5, fresh("b", 25)), (5, None), (6, fresh("c", 90)), (7, fresh("d", 90))]
    data += [(None, f"{fresh('e', 200)} {fresh('e', 40)}"), (None, fresh("f", 30)), (None, None), (None, fresh("g", 300))]
    got = remove_repeats(spark.createDataFrame(data, "doc_id long, text string").coalesce(1)).collect()
    removed = {(r.doc_id, (r.text or "")[:2]): r.n_removed for r in got}
    assert {k: n for k, n in removed.items() if n} == {(5, "a0"): 30, (None, "e0"): 40}


def test_repeated_rows_keep_their_words_across_batches(spark):
    text = " ".join(f"w{i}" for i in range(50))
    frame = spark.createDataFrame([(1, text)] * 3 + [(2, text)], "doc_id long, text string").repartition(4)
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "1")
    try:
        got = sorted((r.doc_id, r.n_removed) for r in remove_repeats(frame).collect())
    finally:
        spark.conf.set(size, before)
    assert got == [(1, 0)] * 3 + [(2, 50)]


def _fingerprint(text: str | None) -> int:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    own = texts.words(lower)
    hashes = [xxhash.xxh64_intdigest(" ".join(own[i : i + 3]).encode(), 42) for i in range(max(1, len(own) - 2))] if own else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_all_fingerprints_within_two_bits(spark):
    data = texts.rows()
    prints, root = {r[0]: _fingerprint(r[1]) for r in data}, {r[0]: r[0] for r in data}
    for _ in data:
        for a in root:
            root[a] = min(root[b] for b in root if (prints[a] ^ prints[b]).bit_count() <= 2)
    got = near_copies(texts.frame(spark)).collect()
    assert {r.doc_id: r.fingerprint & (1 << 64) - 1 for r in got} == prints
    assert {r.doc_id: r.component_id for r in got} == root
    kept = drop_near_copies(texts.frame(spark))
    assert {r.doc_id for r in kept.collect()} == set(root.values()) and kept.columns == texts.frame(spark).columns
    assert near_copies(texts.frame(spark, [])).count() == 0


def test_only_the_copy_goes_among_rows_without_or_with_a_shared_id(spark):
    fresh = lambda name: " ".join(f"{name}{i}" for i in range(40))
    data = [(1, fresh("a")), (None, fresh("a")), (None, fresh("b")), (None, None), (2, fresh("c")), (3, fresh("c")), (3, fresh("d"))]
    left = drop_near_copies(spark.createDataFrame(data, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.text) for r in left} == {data[i] for i in (0, 2, 3, 4, 6)} and len(left) == 5


def test_components_of_a_long_path_a_star_and_a_loop(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(5, 1000 + i) for i in range(50)] + [(7, 7), (9, 8), (8, 9)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(101, 141)} | {1000 + i: 5 for i in range(50)} | {9: 8}
