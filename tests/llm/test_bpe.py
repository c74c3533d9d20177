"""Token ids and decoded texts against the `tokenizers` library."""

from __future__ import annotations

import hashlib
import json
import os
import random

from tokenizers import Tokenizer

from resaleflow.llm.bpe import PairMerger, decode_ids, encode_texts
from resaleflow.llm import corpus_jobs
from tests.conftest import data_dir
from tests.llm import texts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], corpus_jobs.WORD_VOCABULARY_FILE)


def odd_texts() -> list[str]:
    """Made-up texts of characters that are easily taken for others: marks, spaces, capitals with two forms, very new letters."""
    rng = random.Random(11)
    letters = "aeéÉͅΣσςİIı'sSdlLtT 12½²\x1c\x85  　​_-<|>\n\t日本ßẞǅ한한ᲉꟋ\U00010d50\U0001f600͸"
    made = ["".join(rng.choices(letters, k=rng.randint(1, 40))) for _ in range(2000)]
    return made + ["a<|endoftext|>B <|startoftext|>", "<|ENDOFTEXT|>", "ΟΔΟΣ ΟΔΟΣ.", "I'LL we're", "ab" * 3000]


def test_ids_and_decoded_texts_are_those_of_the_library(spark):
    data = [*texts.rows(), *((1000 + i, t, *[None] * 5) for i, t in enumerate(odd_texts())), (None, "x", *[None] * 5), (1000, "x", *[None] * 5)]
    library = Tokenizer.from_file(PATH)
    rows = decode_ids(encode_texts(texts.frame(spark, data), PATH), PATH).collect()
    expected = [library.encode(text or "", add_special_tokens=False).ids for _, text, *_ in data]
    want = [(str(d[0]), d[1], ids, library.decode(ids, skip_special_tokens=False)) for d, ids in zip(data, expected, strict=True)]
    key = lambda r: (r[0], r[1] or "")
    got = sorted(((str(r.doc_id), r.text, r.ids, r.decoded) for r in rows), key=key)
    for a, b in zip(got, sorted(want, key=key), strict=True):
        assert a == b
    assert encode_texts(texts.frame(spark, []), PATH).count() == 0


def test_ids_that_are_unknown_or_missing_are_left_out(spark):
    frame = spark.createDataFrame([(1, [320, None, -1, 10**6, 49407]), (2, None), (3, [])], "id long, ids array<int>")
    assert {r.id: r.decoded for r in decode_ids(frame, PATH).collect()} == {1: "a</w> <|endoftext|>", 2: "", 3: ""}


def test_merges_go_by_rank_then_from_the_left():
    with open(PATH, encoding="utf-8") as file:
        merger = PairMerger(json.load(file))
    rng = random.Random(12)
    for _ in range(3000):
        word = "".join(rng.choices("ainthere", k=rng.choice([1, 2, 9, 30, 300]))).encode()
        ids = [merger.inner[b] for b in word[:-1]] + [merger.last[word[-1]]]
        while pairs := [(merger.ranks[p], i) for i, p in enumerate(zip(ids, ids[1:])) if p in merger.ranks]:
            rank, i = min(pairs)
            ids[i : i + 2] = [merger.merged[rank]]
        assert merger.encode(word) == ids
    assert len(merger.encode(b"in" * 300_000)) == 300_000


def test_job_digests(spark):
    folder, library = data_dir("sf0.001"), Tokenizer.from_file(PATH)
    texts_of = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    for row in corpus_jobs.encoded_documents(spark, folder).collect():
        ids = library.encode(texts_of[row.doc_id] or "", add_special_tokens=False).ids
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (" ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False))]
        assert [row.n_tokens, row.ids_sha256, row.decoded_sha256] == [len(ids), *digests]
