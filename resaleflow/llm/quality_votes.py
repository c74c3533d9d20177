"""Filters documents by rules that vote, instead of asking each document to pass them all.

Every rule votes good or bad, or abstains. How often each rule says what about good and about
bad documents is unknown and is estimated by expectation-maximisation over all documents; the
posterior probability of being good then decides. Only the number of documents for each
pattern of votes matters for that, a table whose size depends on the rules alone.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from resaleflow.llm.frames import free_name, keep_written, map_columns
from resaleflow.llm.text_statistics import NAMES, text_statistics

#: Per rule a condition for the vote "good" and one for "bad"; otherwise it abstains.
RULES = {
    "word_length": ("word_chars between 3.5 * n_words and 7 * n_words", "word_chars not between 2.5 * n_words and 12 * n_words"),
    "symbols": ("100 * n_symbols <= n_words", "10 * n_symbols > n_words"),
    "repeated_lines": ("n_dup_lines = 0", "10 * n_dup_lines > 4 * n_lines"),
    "repeated_words": ("20 * n_repeat_words <= n_words", "10 * n_repeat_words > 2 * n_words"),
    "capitals": ("20 * n_upper <= n_chars", "10 * n_upper > 3 * n_chars"),
    "punctuation": ("100 * n_marks between n_chars and 6 * n_chars", "10 * n_marks > n_chars"),
    "line_ends": ("10 * n_ended_lines >= 9 * n_lines", "10 * n_ended_lines < 4 * n_lines"),
    "vocabulary": ("10 * n_distinct_words >= 4 * n_words", "20 * n_distinct_words < n_words"),
}
BASE_FAILED = "n_words < 20 or 100 * n_repeat_words > 30 * n_words"


def posteriors(votes: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Probability that documents with these votes (0 abstain, 1 good, 2 bad; a row each) are good.

    Starts from doubts about each document that any rule votes against; how often the rules say what
    of either class, and the share of good documents, are then re-estimated until nothing changes.
    """
    p = np.array([0.95, 0.3, 0.05])[np.minimum((votes == 2).sum(axis=1), 2)]
    said = votes[:, :, None] == np.arange(3)
    for _ in range(rounds):
        log_odds = np.zeros(len(p))
        for weight, sign in ((counts * p, 1), (counts * (1 - p), -1)):
            rates = (weight[:, None, None] * said).sum(axis=0) + 1.0
            rates /= rates.sum(axis=1, keepdims=True)
            log_odds += sign * (np.log(weight.sum() + 1) + (said * np.log(rates)).sum(axis=(1, 2)))
        before, p = p, 1 / (1 + np.exp(-np.clip(log_odds, -500, 500)))
        if np.abs(p - before).max() < 1e-6:
            break
    return p


def judge_quality(documents: DataFrame, rules: dict[str, tuple[str, str]] = RULES, threshold: float = 0.5) -> DataFrame:
    """Per document its statistics, `base_failed`, `p_good` and `kept`; the text itself is not returned.

    Conditions are SQL over the counts named in `text_statistics.NAMES`. `base_failed` marks fewer
    than 20 words, or more than 30% of the words in passages of 8 words that the text repeats.
    Such documents are not kept; of the others, those with a posterior of `threshold` or more are.
    A null or empty text has no words and fails. All other columns are returned as they are,
    except those with the names above; no row is dropped or merged.
    """
    votes = free_name(documents, "votes")
    counted = map_columns(documents, ", ".join(f"{n} long" for n in NAMES), lambda batch: text_statistics(batch.column("text")), ("text",))
    digits = [F.expr(f"case when {bad} then 2 when {good} then 1 else 0 end") * 3**i for i, (good, bad) in enumerate(rules.values())]
    counted = keep_written(counted.withColumn(votes, sum(digits, F.lit(0)).cast("int")), "quality-votes")
    patterns = counted.groupBy(votes).count().collect()
    seen = np.array([r[0] for r in patterns], int)
    p = posteriors(seen[:, None] // 3 ** np.arange(len(rules)) % 3, np.array([r[1] for r in patterns], float)) if patterns else []
    table = counted.sparkSession.createDataFrame([(int(v), float(x)) for v, x in zip(seen, p, strict=True)], f"`{votes}` int, p_good double")
    judged = counted.drop("p_good").join(F.broadcast(table), votes).drop(votes)
    return judged.withColumn("base_failed", F.expr(BASE_FAILED)).withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= threshold))
