"""Turns raw documents into packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and gets what the stage before kept. All but the last
return the columns of `documents`. `run` writes each stage's result to the shared folder of
`spark.checkpoint.dir` and goes on from there, so that a lost executor costs one stage at most.
Rows without a doc_id, empty texts and repeated rows are treated as the operators' docstrings say.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from resaleflow.llm import corpus_jobs, decontamination, packing, quality_classifier, simhash, substrings
from resaleflow.llm.frames import free_name, keep_written

PASSAGE_WORDS = 20
SEQUENCE_TOKENS = 2048


def classify_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    model = corpus_jobs.quality_model(docs, corpus_jobs.table(spark, data_dir, "labels"))
    names = free_name(docs, "score"), free_name(docs, "predicted")
    return quality_classifier.score_quality(docs, model, names=names).where(F.col(names[1]) == 1).drop(*names)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document, the one with the smallest id, of each group of near copies."""
    return simhash.drop_near_copies(docs, shingle=3, max_bits=2)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts passages that an earlier document, or an earlier part of the same one, has already; drops documents left without a word."""
    words, removed = counts = free_name(docs, "n_words"), free_name(docs, "n_removed")
    cleaned = substrings.remove_repeats(docs, PASSAGE_WORDS, counts).where(f"`{removed}` < `{words}` or `{removed}` = 0")
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.when(F.col(removed) > 0, F.char_length("text")).otherwise(F.col("n_chars")).cast("long"))
    return cleaned.select(docs.columns)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents with a passage that nearly equals a benchmark item."""
    return decontamination.drop_contaminated(docs, corpus_jobs.table(spark, data_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Places the tokenized documents in training sequences."""
    return packing.pack_documents(docs, corpus_jobs.vocabulary(), SEQUENCE_TOKENS)


STAGES = [
    ("quality classifier", classify_quality),
    ("near-copy removal", drop_near_copies),
    ("repeated passages", remove_repeated_passages),
    ("benchmark decontamination", decontaminate),
    ("sequence packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in order, from the documents in `data_dir` to the places of their pieces in sequences."""
    docs = corpus_jobs.table(spark, data_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = keep_written(stage(spark, docs, data_dir), "corpus")
    return STAGES[-1][1](spark, docs, data_dir)
