"""Quality rules as weak supervision.

Requiring a text to pass every rule discards good text on each rule's false positives. Instead, each rule votes for a
text, votes against it, or abstains. Expectation-maximisation (EM) estimates each rule's accuracy on good and poor text
from rule agreement alone (Dawid and Skene, 1979), and the weighted votes are combined into one probability.

Spark counts the documents per vote pattern, and every EM iteration uses only these counts. They are collected to the
driver if there are few patterns. If many rules produce many patterns, each iteration runs as an aggregation instead.
"""

import operator
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.llm.rows import join_row_results, row_key
from pitchside.llm.text_statistics import (
    mean_word_length,
    text_quality_ratios,
    text_statistics,
)
from pitchside.operators.reshape import evaluate_once
from pitchside.workspace import measure, store

AGAINST, ABSTAIN, FOR = -1, 0, 1
MAX_COLLECTED_PATTERNS = 100_000

# Thresholds for ``text_quality_ratios``: vote FOR at or below the first value, AGAINST at or above the second.
RATIO_THRESHOLDS = {
    "symbols": (0.01, 0.04),
    "capitals": (0.15, 0.35),
    "unusual_characters": (0.02, 0.10),
    "exclamations": (0.01, 0.04),
    "words_without_letters": (0.15, 0.30),
    "echoed_words": (0.08, 0.20),
    "repeated_passages": (0.15, 0.30),
    "repeated_lines": (0.15, 0.30),
}

# Priors, weighted as the fraction ``_ASSUMED_SHARE`` of the corpus: most text is good,
# a rule rarely votes against good text, and any single rule detects only part of the poor text.
_ASSUMED_GOOD = 0.8
_ASSUMED_ACCURACY_ON_GOOD = 0.98
_ASSUMED_ACCURACY_ON_POOR = 0.4
_ASSUMED_SHARE = 0.005
_MAX_STEPS, _TOLERANCE = 500, 1e-9


def _threshold_vote(value: Column, max_good: float, min_poor: float) -> Column:
    return (
        F.when(value >= min_poor, AGAINST)
        .when(value <= max_good, FOR)
        .otherwise(ABSTAIN)
    )


def standard_rules(counts: Column) -> dict[str, Column]:
    """Return each rule's vote for a ``text_statistics`` struct. All rules abstain on text with no words."""
    ratios = text_quality_ratios(counts)
    votes = {
        name: _threshold_vote(ratios[name], *thresholds)
        for name, thresholds in RATIO_THRESHOLDS.items()
    }
    votes["word_length"] = _threshold_vote(
        F.abs(mean_word_length(counts) - 5.5), 1.5, 3.0
    )
    votes["symbols_per_word"] = _threshold_vote(
        counts.n_symbols / (counts.n_words + 10), 0.1, 0.3
    )
    # Heaps' law: the vocabulary of prose grows at least roughly as fast as this power of its word count.
    votes["small_vocabulary"] = _threshold_vote(
        F.pow(counts.n_words, 0.75) / (counts.n_distinct_words + 1), 1.0, 1.5
    )
    return {
        name: F.when(counts.n_words > 0, vote).otherwise(ABSTAIN)
        for name, vote in votes.items()
    }


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good text, and each rule's accuracy on good and poor text when it does not abstain."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_poor: np.ndarray

    def _log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds of good text and each rule's log-likelihood ratios for FOR and AGAINST votes."""
        return (
            float(np.log(self.good_share / (1 - self.good_share))),
            np.log(self.accuracy_on_good / (1 - self.accuracy_on_poor)),
            np.log((1 - self.accuracy_on_good) / self.accuracy_on_poor),
        )

    def expect(self, patterns: np.ndarray) -> np.ndarray:
        """Return the posterior probability of good text for each vote pattern."""
        prior, for_weights, against_weights = self._log_odds()
        return 1 / (
            1
            + np.exp(
                -prior
                - (patterns == FOR) @ for_weights
                - (patterns == AGAINST) @ against_weights
            )
        )

    def probability(self, votes: Column) -> Column:
        """Return the same probability as ``expect`` for an array column of votes."""
        prior, for_weights, against_weights = self._log_odds()
        evidence = [
            F.when(votes[i] == FOR, for_weight)
            .when(votes[i] == AGAINST, against_weight)
            .otherwise(0.0)
            for i, (for_weight, against_weight) in enumerate(
                zip(for_weights.tolist(), against_weights.tolist())
            )
        ]
        return 1 / (1 + F.exp(-reduce(operator.add, evidence, F.lit(prior))))


def _e_step_local(
    patterns: np.ndarray, documents: np.ndarray, model: LabelModel | None
) -> np.ndarray:
    """Return the expected counts per class (good, poor) of documents, FOR votes per rule and AGAINST votes per rule.

    If ``model`` is None, a text counts as good when no rule votes against it.
    """
    posterior = (
        (patterns != AGAINST).all(axis=1) * 1.0
        if model is None
        else model.expect(patterns)
    )
    indicators = np.hstack(
        [np.ones((len(patterns), 1)), patterns == FOR, patterns == AGAINST]
    )
    return documents * np.array([posterior, 1 - posterior]) @ indicators


def _e_step_distributed(
    tally: DataFrame, n_rules: int, model: LabelModel | None
) -> np.ndarray:
    """Compute the same counts as ``_e_step_local`` in a single Spark aggregation over all vote patterns."""
    votes, posterior = F.col("votes"), F.col("belief")
    passes_all = (~F.array_contains(votes, AGAINST)).cast("double")
    posterior_df = evaluate_once(
        tally, {"belief": passes_all if model is None else model.probability(votes)}
    )
    indicators = [
        F.lit(True),
        *[votes[i] == vote for vote in (FOR, AGAINST) for i in range(n_rules)],
    ]
    sums = [
        F.sum(F.col("count") * p * flag.cast("int"))
        for p in (posterior, 1 - posterior)
        for flag in indicators
    ]
    return np.reshape(posterior_df.agg(*sums).first(), (2, -1))


def _m_step(expected_counts: np.ndarray) -> LabelModel:
    """Estimate the model from the expected document and vote counts, smoothed by the priors."""
    (n_good, n_poor), (votes_for, votes_against) = expected_counts[:, 0], np.hsplit(
        expected_counts[:, 1:], 2
    )
    pseudocount = 10 + _ASSUMED_SHARE * (n_good + n_poor)
    total_votes = votes_for + votes_against + pseudocount
    return LabelModel(
        float((n_good + pseudocount * _ASSUMED_GOOD) / (n_good + n_poor + pseudocount)),
        (votes_for[0] + pseudocount * _ASSUMED_ACCURACY_ON_GOOD) / total_votes[0],
        (votes_against[1] + pseudocount * _ASSUMED_ACCURACY_ON_POOR) / total_votes[1],
    )


def fit_label_model(
    votes_df: DataFrame,
    n_rules: int,
    votes: str = "votes",
    max_collected_patterns: int = MAX_COLLECTED_PATTERNS,
) -> LabelModel:
    """Fit rule accuracies to the ``votes`` arrays with EM, initially labelling a text good if it fails no rule.

    Any number of rules is supported. ``max_collected_patterns`` bounds driver memory and does not affect the result.
    """
    counts_df, metrics = measure(
        votes_df.groupBy(F.col(votes).alias("votes")).count(), patterns=F.count("*")
    )
    if metrics["patterns"] > max_collected_patterns:
        e_step = partial(_e_step_distributed, counts_df, n_rules)
    else:
        rows = np.array(
            sorted([*pattern, count] for pattern, count in counts_df.collect())
        ).reshape(-1, n_rules + 1)
        e_step = partial(_e_step_local, rows[:, :-1], rows[:, -1])
    expected_counts = e_step(None)
    for _ in range(_MAX_STEPS):
        previous_counts = expected_counts
        expected_counts = e_step(_m_step(expected_counts))
        if np.allclose(previous_counts, expected_counts, rtol=_TOLERANCE):
            break
    return _m_step(expected_counts)


def score_with_rules(
    docs: DataFrame,
    rules: Callable[[Column], Mapping[str, Column]] = standard_rules,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add ``statistics``, ``objecting_rules`` (names of rules voting against) and ``quality_probability`` to ``docs``.

    ``rules`` maps a ``text_statistics`` struct to named votes; a null vote is an abstention. Texts are never
    truncated, and null text is treated as empty. If all rules abstain, the probability is the fraction of good text
    in the corpus. Duplicate rows count once when fitting the model.

    Every row is returned regardless of its id, and empty input gives empty output. Other columns pass through, except
    that existing columns with the three output names are overwritten.
    """
    key = row_key(doc_id, text)
    votes = rules(F.col("statistics"))
    stats_df = docs.select(
        key.alias("key"), text_statistics(text).alias("statistics")
    ).distinct()
    votes_df = store(
        stats_df.withColumn(
            "votes", F.array(*[F.nvl(vote, F.lit(ABSTAIN)) for vote in votes.values()])
        )
    )
    model = fit_label_model(votes_df, len(votes))

    def build_output_columns(result: Column) -> dict[str, Column]:
        failed_rules = F.filter(
            F.lit(list(votes)), lambda _, i: result.votes[i] == AGAINST
        )
        probability = model.probability(result.votes)
        return {
            "statistics": result.statistics,
            "objecting_rules": failed_rules,
            "quality_probability": probability,
        }

    return join_row_results(docs, key, votes_df, build_output_columns)
