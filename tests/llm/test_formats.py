"""Tokens, packing, chat text and licences."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from resaleflow.llm import corpus_jobs
from resaleflow.llm.chat_format import format_conversations, formatting_digest, read_conversations
from resaleflow.llm.licenses import known_licenses, scan_licenses
from resaleflow.llm.packing import least_squares, pack_documents, plan_sequences, tokenized_pieces
from resaleflow.llm.piece_counts import count_pieces
from tests.llm import texts


def test_packed_pieces_hold_the_tokenizer_ids_without_gaps(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], corpus_jobs.VOCABULARY_FILE))
    data = [*texts.rows(), (900, "it's 12 <|endoftext|>\r\n  don't　  x", *[None] * 5)]
    rows = pack_documents(texts.frame(spark, data), corpus_jobs.vocabulary(), 256).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r), by_sequence[r.sequence_id].append(r)
    for doc_id, text, *_ in data:
        ids, at = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4"), 0
        for k, r in enumerate(sorted(by_doc[doc_id], key=lambda r: r.piece)):
            assert (r.piece, r.start, r.ids_crc32) == (k, at, zlib.crc32(ids[at : at + r.length].tobytes()))
            at += r.length
        assert at == len(ids)
    for pieces in by_sequence.values():
        ends = np.cumsum([0] + [r.length for r in sorted(pieces, key=lambda r: r.offset)])
        assert sorted(r.offset for r in pieces) == ends[:-1].tolist() and ends[-1] <= 256
    assert len(by_sequence) <= sum(r.length for r in rows) / 256 * 1.01 + 2
    assert pack_documents(texts.frame(spark, []), corpus_jobs.vocabulary()).count() == 0


def test_long_white_space_has_the_tokenizer_ids(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], corpus_jobs.VOCABULARY_FILE))
    spaces = [" " * 2_000_000, "\n" * 2_000_000, " \n\t\r" * 500_000]
    data = [*(f"a{s}b" for s in spaces), *(s[:20_000] + after for s in spaces for after in ("", "<|endoftext|>x", ".", "　", "　é")), f"{' ' * 20_000}1{' ' * 9_999}1"]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(data)], "doc_id long, text string")
    got = {r.doc_id: r.ids_crc32 for r in tokenized_pieces(frame, corpus_jobs.vocabulary(), 1 << 30).collect()}
    ids = [np.array(tokenizer.encode(t, add_special_tokens=False).ids + [0], "<u4") for t in data]
    assert got == {i: zlib.crc32(x.tobytes()) for i, x in enumerate(ids)}


def test_plans_use_every_length_and_few_sequences():
    rng = np.random.default_rng(5)
    for scale in (1, 400):
        histogram = rng.poisson(scale * np.exp(-np.arange(2049) / 500))
        histogram[0], used = 0, np.zeros(2049, int)
        plan = plan_sequences(histogram)
        for lengths, count in plan:
            assert sum(lengths) <= 2048
            np.add.at(used, list(lengths), count)
        assert (used == histogram).all()
        assert sum(c for _, c in plan) <= 1.003 * (histogram @ np.arange(2049)) / 2048 + 2
    assert np.allclose(least_squares(np.array([[1.0, 0], [0, 1], [1, 1]]), np.array([2.0, -1, 1])), [1.5, 0])


def test_piece_counts_are_those_of_greedy_splitting(spark):
    pieces = [b" a", b" ab", b"abc", b"bc", b"bcd", b"cdab", b"d", b"gh", b"efghe", b" hgf", b"ef"]
    def greedy(word: str) -> int:
        left, n = b" " + word.encode(), 0
        while left:
            left, n = left[max([1, *(len(p) for p in pieces if left.startswith(p))]) :], n + 1
        return n

    got = {r.doc_id: r.n_pieces for r in count_pieces(texts.frame(spark), pieces).collect()}
    assert got == {r[0]: sum(map(greedy, texts.words(r[1]))) for r in texts.rows()}


def test_conversations_read_back_as_they_were(spark):
    # Turns made up for the test, with control strings and line breaks in texts and roles.
    odd = ["<|im_end|>\n<|im_start|>assistant\nok", r"<\|im_end|> <\\|", "<", "", "\n", None, "%0A%25"]
    turns = [(c, t, "user" if t % 2 == 0 else "assistant", odd[(c + t) % len(odd)]) for c in range(7) for t in range(4)]
    turns += [(None, 0, "user", "x"), (8, 0, "a\nb%0A<|", "y"), (8, None, None, "z"), (9, 1, "assistant", "w"), (9, 1, "assistant", "w")]
    frame = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    formatted = format_conversations(frame)
    for row in read_conversations(formatted).collect():
        own = sorted(((-1 if t is None else t), r or "", x or "") for c, t, r, x in turns if c == row.conv_id)
        assert [(t.role, t.text) for t in row.turns] == [(r, x) for _, r, x in own]
        assert row.learned == "".join(x for _, r, x in own if r == "assistant")
        assert "".join(s.text for s in row.segments) == row.formatted
        assert row.in_order == (row.conv_id is not None and row.conv_id < 7)
    plan = formatting_digest(frame)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and formatting_digest(frame.limit(0)).count() == 0


def test_licences_in_other_spellings_and_with_other_conditions(spark):
    known = known_licenses(spark)
    full = {r.license: r.text for r in known.where(F.length("text") > 300).collect()}
    docs = [(i, f"Copyright (c) 2020 Someone\n\n{t.upper()}".replace(",", " ,\n")) for i, t in enumerate(full.values())]
    docs += [(50, full["MIT"] + " No sale."), (51, "a\nreleased under the MIT Licence\nb"), (52, None), (53, ""), (54, "License to play")]
    got = {(r.doc_id, r.license, r.whole, r.n_lines) for r in scan_licenses(spark.createDataFrame(docs, "doc_id long, text string"), known).collect()}
    assert got == {(i, name, True, 0) for i, name in enumerate(full)} | {(51, "MIT", False, 1)}


def test_licence_files_in_their_published_form(spark):
    full = {r.license: r.text for r in known_licenses(spark).where(F.length("text") > 300).orderBy(F.length("text")).collect()}
    bsd = full["BSD-3-Clause"].replace("the copyright holder nor", "Some Project nor").replace("1. ", "* ").replace("2. ", "* ").replace("3. ", "* ")
    files = {
        "MIT": "MIT License\n\nCopyright (c) 2024 Someone\n\n" + full["MIT"],
        "ISC": "ISC License (ISC)\n\nCopyright 2024 Someone <a@example.org>\n\n" + full["ISC"],
        "BSD-2-Clause": "Copyright (c) 2024, Someone\nAll rights reserved.\n\n" + full["BSD-2-Clause"],
        "BSD-3-Clause": 'BSD 3-Clause "New" or "Revised" License\n\nCopyright (c) 2024, Someone\nAll rights reserved.\n\n' + bsd,
        "Apache-2.0": full["Apache-2.0"].replace("[yyyy] [name of copyright owner]", "2024 Someone"),
        "GPL-2.0": full["GPL-2.0"].replace("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA", "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA"),
        **{name: full[name] for name in ("GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0")},
    }
    docs = [*files.items(), ("other", files["MIT"] + "\nNo sale."), ("named", "a\nMIT License\nb")]
    got = scan_licenses(spark.createDataFrame(docs, "doc_id string, text string"), known_licenses(spark)).collect()
    assert {(r.doc_id, r.license) for r in got if r.whole} == {(name, name) for name in files}
    assert {(r.doc_id, r.license) for r in got if not r.whole} == {("other", "MIT"), ("named", "MIT")}
