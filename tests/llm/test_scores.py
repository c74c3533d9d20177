"""Language, quality and benchmark search: brute force where it exists, else accuracy on held-out texts."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from resaleflow.llm import corpus_jobs, languages, quality_classifier, quality_votes
from resaleflow.llm.decontamination import closest_stretches, drop_contaminated, edit_distances, find_items
from resaleflow.llm.text_statistics import text_statistics
from tests.conftest import data_dir
from tests.llm import texts


def test_language_of_held_out_documents(spark):
    truth = {r.doc_id: r.lang for r in corpus_jobs.table(spark, data_dir("sf0.01"), "documents").collect()}
    got = [r for r in corpus_jobs.document_languages(spark, data_dir("sf0.01")).collect() if r.held_out and truth[r.doc_id]]
    assert np.mean([r.lang_pred == truth[r.doc_id] for r in got]) > 0.97
    assert all(0 <= r.score <= 1 for r in got)


def test_phrases_are_longest_matches_with_the_sample():
    sample, text = b"abracadabra abra", b"abra zzcad dabrac"
    model = languages.LanguageModel({"x": sample})
    at = phrases = 0
    while at < len(text):
        size = 1
        while at + size < len(text) and text[at : at + size + 1] in sample:
            size += 1
        at, phrases = at + size, phrases + 1
    got = model.phrases(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
    assert abs(int(got[0, 0]) - phrases) <= 2  # a byte that the sample lacks ends a phrase and is one


def test_texts_without_letters_and_models_without_languages(spark):
    model = languages.learn(texts.frame(spark))
    odd = spark.createDataFrame([(None, None), (1, "123 !"), (2, ""), (3, "a")], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in languages.identify_language(odd, model).collect()} == {None: "und", 1: "und", 2: "und", 3: "en"}
    none = languages.learn(texts.frame(spark, []))
    assert {r.lang_pred for r in languages.identify_language(odd, none).collect()} == {"und"}


def test_quality_of_held_out_documents(spark):
    truth = {r.doc_id: r.quality for r in corpus_jobs.table(spark, data_dir("sf0.01"), "labels").collect()}
    got = [r for r in corpus_jobs.quality_scores(spark, data_dir("sf0.01")).collect() if r.held_out and r.doc_id in truth]
    assert np.mean([r.predicted == truth[r.doc_id] for r in got]) > 0.9


def test_scores_without_enough_labels(spark):
    labels = spark.createDataFrame([(1, 1), (1, 1), (2, None), (None, 0)], "doc_id long, quality int")
    for known, share in ((labels, 1.0), (labels.limit(0), 0.5)):
        scored = quality_classifier.score_quality(texts.frame(spark), quality_classifier.fit(texts.frame(spark), known))
        assert {r.score for r in scored.collect()} == {share} and "id" in scored.columns


def test_counts_of_the_vote_filter(spark):
    got = {r.doc_id: r for r in quality_votes.judge_quality(texts.frame(spark)).collect()}
    for doc_id, text, *_ in texts.rows():
        own = texts.words(text)
        windows = Counter(tuple(own[i : i + 8]) for i in range(len(own) - 7))
        repeated = {i + k for i in range(len(own) - 7) for k in range(8) if windows[tuple(own[i : i + 8])] > 1}
        lines = [x for x in (text or "").split("\n") if texts.words(x)]
        want = (len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        row = got[doc_id]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want
        assert row.base_failed == (len(own) < 20 or 100 * len(repeated) > 30 * len(own)) and not (row.kept and row.base_failed)
    assert quality_votes.judge_quality(texts.frame(spark, [])).count() == 0


def test_votes_against_documents_outweigh_votes_for_them():
    votes = np.array([[1, 1, 1, 1], [1, 2, 1, 2], [2, 1, 1, 1], [0, 0, 1, 1]])
    p = quality_votes.posteriors(votes, np.array([900.0, 60, 40, 100]))
    assert p[0] > 0.9 and p[3] > 0.9 and p[1] < 0.5
    assert len(text_statistics(pa.array([], "string"))["n_words"]) == 0


def _edit(words: list[str], rng: random.Random, edits: int) -> list[str]:
    words = list(words)
    for _ in range(edits):
        at = rng.randrange(len(words))
        kind = rng.choice(("put", "cut", "change"))
        words[at : at + (kind != "put")] = [] if kind == "cut" else [f"new{rng.random()}"]
    return words


def test_finds_edited_benchmark_items(spark):
    rng = random.Random(3)
    draw = lambda n: ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n)]
    items = {i: draw(rng.randint(20, 50)) for i in range(60)}
    around = {i: draw(80) + _edit(w, rng, i % 4) + draw(60) for i, w in items.items()}
    clean = {1000 + i: draw(200) for i in range(50)}
    docs = [(i, " ".join(w).upper() if i % 7 == 0 else " \n".join(w)) for i, w in (around | clean).items()] + [(None, None), (5000, "")]
    benchmark = [(i, " ".join(w)) for i, w in items.items()] + [(None, None), (99, "")]
    documents, bench = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(benchmark, "item_id long, text string")
    found = find_items(documents, bench).collect()
    assert all(r.doc_id == r.item_id and r.n_edits <= 0.2 * r.n_words for r in found)
    assert len({r.doc_id for r in found}) >= 57
    left = {r.doc_id for r in drop_contaminated(documents, bench).collect()}
    assert left >= {None, 5000, *clean} and find_items(documents, bench.limit(0)).count() == 0


def test_finds_all_edited_passages_of_long_items(spark):
    rng = random.Random(4)
    draw = lambda n: ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n)]
    items = {i: draw((60, 100, 200, 400)[i % 4]) for i in range(60)}
    docs = []
    for i, words in items.items():
        edited = list(words)
        for at in rng.sample(range(len(words)), len(words) // 5):
            edited[at] = "new"
        docs.append((i, " ".join(draw(30) + edited + draw(30))))
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id long, text string")
    found = find_items(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i) for i in items]


def test_finds_passages_with_replaced_inserted_and_deleted_words(spark):
    rng = random.Random(6)
    draw = lambda n: ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n)]
    cases = list(product(("replace", "insert", "delete"), (0.05, 0.1, 0.15, 0.2), (20, 50, 100, 400)))
    items, docs = [], []
    for case, (kind, share, size) in enumerate(cases):
        for i in range(20):
            words = draw(size)
            edited = list(words)
            for at in sorted(rng.sample(range(size), int(share * size + 1e-9)), reverse=True):
                edited[at : at + (kind != "insert")] = [] if kind == "delete" else draw(1)
            items.append((case * 100 + i, " ".join(words)))
            docs.append((case * 100 + i, " ".join(draw(40) + edited + draw(40))))
    found = find_items(spark.createDataFrame(docs, "doc_id long, text string").repartition(8), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert all(r.doc_id == r.item_id for r in found)
    times = Counter(r.doc_id // 100 for r in found)
    assert {cases[i]: times[i] for i in range(len(cases)) if times[i] < 0.95 * 20} == {}


def test_closest_stretch_is_that_of_a_full_comparison():
    rng = np.random.default_rng(7)
    a, b = rng.integers(1, 4, (200, 6)).astype(np.uint64), rng.integers(1, 4, (200, 11)).astype(np.uint64)
    b[:50, 9:], b[50:100, :3] = 0, 0
    for x, y, start, end, edits in zip(a, b, *closest_stretches(a, b)):
        places = np.flatnonzero(y)
        spans = [(i, j) for i in range(places[0], places[-1] + 2) for j in range(i, places[-1] + 2)]
        costs = {(i, j): int(edit_distances(x[None], np.append(y[i:j], np.uint64(0))[None])[0]) for i, j in spans}
        assert costs[start, end] == edits == min(costs.values())


def test_texts_slightly_shorter_than_an_item(spark):
    item = [f"w{i}" for i in range(20)]
    texts = [item[:7] + item[8:], item[4:], item[5:], item[:16], ["x", *item[3:]], item[:10]]
    documents = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").coalesce(1)
    found = find_items(documents, spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")).collect()
    assert {(r.doc_id, r.first_word, r.n_words, r.n_edits) for r in found} == {(0, 0, 19, 1), (1, 0, 16, 4), (3, 0, 16, 4), (4, 0, 18, 3)}


def test_only_the_contaminated_text_goes_among_rows_without_or_with_a_shared_id(spark):
    item, clean = (" ".join(f"{name}{i}" for i in range(20)) for name in "ab")
    documents = spark.createDataFrame([(None, item), (None, clean), (None, None), (1, item), (1, clean)], "doc_id long, text string")
    left = drop_contaminated(documents, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert {(r.doc_id, r.text) for r in left} == {(None, clean), (None, None), (1, clean)}


def test_edit_distance_of_words():
    a, b = np.array([[1, 2, 3, 4], [1, 2, 3, 4]], np.uint64), np.array([[1, 2, 3, 4], [2, 3, 4, 9]], np.uint64)
    assert edit_distances(a, b).tolist() == [0, 2]


def test_held_out_fifth(spark):
    assert 0 < spark.range(100).select(F.col("id").alias("doc_id")).where(corpus_jobs.held_out()).count() < 50
