"""Corpus jobs that run on a folder of tables; each takes (spark, data_dir) and returns a DataFrame.

The folder holds `documents.parquet` and, where a job needs them, `labels.parquet` and
`benchmark.parquet`. Tokenizer files are read from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from resaleflow.llm import bpe, decontamination, languages, licenses, packing, piece_counts, quality_classifier, quality_votes, simhash, substrings

VOCABULARY_FILE = "byte_bpe_50k.json"
WORD_VOCABULARY_FILE = "word_bpe_49k.json"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary() -> packing.Vocabulary:
    return packing.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


def held_out() -> Column:
    """A fifth of the documents, by id, that models never learn from, so that they can be tested on them."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document, how many lie in passages of 20 words that occurred before, and a digest of the rest."""
    cleaned = substrings.remove_repeats(table(spark, data_dir, "documents"), 20)
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that are or name a known licence."""
    return licenses.scan_licenses(table(spark, data_dir, "documents"), licenses.known_licenses(spark))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from labelled documents outside the held-out fifth."""
    documents = table(spark, data_dir, "documents")
    model = languages.learn(documents.where(~held_out()))
    found = languages.identify_language(documents.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of documents that nearly equal a benchmark item."""
    return decontamination.find_items(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of each document and whether the rules, weighed by their accuracy, keep it."""
    judged = quality_votes.judge_quality(table(spark, data_dir, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "p_good")


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and greedy word pieces of each document."""
    return piece_counts.count_pieces(table(spark, data_dir, "documents").select("doc_id", "text"), list(vocabulary()))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each tokenized document stands in sequences of 2048 tokens."""
    return packing.pack_documents(table(spark, data_dir, "documents"), vocabulary(), 2048)


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint, and the smallest id among its near copies."""
    groups = simhash.near_copies(table(spark, data_dir, "documents"), shingle=3, max_bits=2)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def quality_model(documents: DataFrame, labels: DataFrame) -> quality_classifier.Discriminant:
    """Learned from labelled documents outside the held-out fifth."""
    return quality_classifier.fit(documents, labels.where(~held_out()))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of each document, as a probability and as a decision at 0.3."""
    documents = table(spark, data_dir, "documents")
    scored = quality_classifier.score_quality(documents.select("doc_id", "text"), quality_model(documents, table(spark, data_dir, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of each document, and digests of its token ids and of the text decoded from them."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY_FILE)
    read = bpe.decode_ids(bpe.encode_texts(table(spark, data_dir, "documents").select("doc_id", "text"), path), path)
    return read.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
