"""Classify document quality with weak supervision, learning rule accuracies without labels.

Each rule casts a vote, and no single rule determines the result. Spark counts each vote
combination across the corpus, and expectation-maximisation (Dawid and Skene, 1979) estimates the
rule accuracies from that small table. A document's votes then give the probability that it is
good. Texts are scanned once using only native Spark expressions and are never shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import exp, log
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, when

from shelfspark.llm.frames import store, text_or_empty, expand_struct
from shelfspark.llm.text_signals import text_signals

GOOD, ABSTAIN, BAD = 1, 0, -1

# Three possible votes per rule give at most 3**12 combinations, bounding the model's input size.
MAX_RULES = 12

# Smoothing prior: the assumed accuracy and its weight as a pseudo-count of documents.
_ASSUMED_ACCURACY, _ASSUMED_DOCUMENTS = 0.8, 5


class QualityRule(NamedTuple):
    """A labelling rule that thresholds ``measure``, a SQL expression over ``text_signals``."""

    name: str
    measure: str
    good: tuple[float, float]
    tolerable: tuple[float, float]

    def vote(self) -> Column:
        """Return GOOD inside ``good``, BAD outside ``tolerable``, and ABSTAIN if neither or null."""
        value = expr(self.measure)
        label = when(value.between(*self.good), GOOD).when(
            ~value.between(*self.tolerable), BAD
        )
        return label.otherwise(ABSTAIN)


RULES = (
    QualityRule("word_length", "try_divide(word_chars, n_words)", (3.5, 7), (3, 10)),
    QualityRule("symbols", "try_divide(n_symbols, n_words)", (0, 0.03), (0, 0.1)),
    QualityRule(
        "letter_words", "try_divide(n_letter_words, n_words)", (0.9, 1), (0.8, 1)
    ),
    QualityRule("mark_runs", "try_divide(n_mark_runs, n_words)", (0, 0.01), (0, 0.1)),
    QualityRule("capitals", "try_divide(n_capitals, word_chars)", (0, 0.1), (0, 0.3)),
    QualityRule("digits", "try_divide(n_digits, word_chars)", (0, 0.05), (0, 0.25)),
    QualityRule(
        "repeated_lines",
        "if(n_lines >= 10, n_dup_lines / n_lines, null)",
        (0, 0.1),
        (0, 0.3),
    ),
    QualityRule(
        "repeated_words", "try_divide(n_repeat_words, n_words)", (0, 0.15), (0, 0.35)
    ),
    QualityRule(
        "vocabulary",
        "try_divide(ln(n_distinct_words), ln(n_words))",
        (0.8, 1),
        (0.7, 1),
    ),
)

# Hard filter: reject texts that are too short to classify or mostly repetition, regardless of votes.
BASE_FAILURE = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"


class RuleAccuracy(NamedTuple):
    """A rule's accuracy on good and on bad documents, excluding abstentions."""

    on_good: float
    on_bad: float

    def evidence(self, vote: int) -> float:
        """Return the vote's log-odds contribution, or 0 if the rule is worse than chance."""
        if vote == GOOD:
            return max(0.0, log(self.on_good / (1 - self.on_bad)))
        return min(0.0, log((1 - self.on_good) / self.on_bad)) if vote == BAD else 0.0


class LabelModel(NamedTuple):
    """The class prior for good documents and per-rule accuracies, assuming independent errors."""

    good_share: float
    accuracies: tuple[RuleAccuracy, ...]

    def probability(self, votes: Sequence[int]) -> float:
        """Return the posterior probability that a document is good, given its votes."""
        evidence = sum(
            rule.evidence(vote) for rule, vote in zip(self.accuracies, votes)
        )
        return 1 / (1 + exp(-evidence) * (1 - self.good_share) / self.good_share)

    def probability_column(self, votes: Column) -> Column:
        """Return ``probability`` as a Spark expression over an array column of votes."""
        evidence = lit(0.0)
        for rule_idx, rule in enumerate(self.accuracies):
            weights = lit([rule.evidence(vote) for vote in (BAD, ABSTAIN, GOOD)])
            evidence += weights[votes[rule_idx] - BAD]
        return 1 / (1 + F.exp(-evidence) * (1 - self.good_share) / self.good_share)


def fit_label_model(
    vote_counts: Mapping[tuple[int, ...], int], n_rules: int
) -> LabelModel:
    """Fit the model by expectation-maximisation on document counts per vote combination.

    The prior for good documents is at least 0.5, so one with no bad votes never scores below 0.5.
    """
    posteriors = {votes: 0.25 ** votes.count(BAD) for votes in sorted(vote_counts)}

    def smooth_ratio(count: float, total: float) -> float:
        return (count + _ASSUMED_ACCURACY * _ASSUMED_DOCUMENTS) / (
            total + _ASSUMED_DOCUMENTS
        )

    def fit_accuracy(rule_idx: int, label: int) -> float:
        weights = dict.fromkeys((GOOD, ABSTAIN, BAD), 0.0)
        for votes, p_good in posteriors.items():
            weights[votes[rule_idx]] += vote_counts[votes] * (
                p_good if label == GOOD else 1 - p_good
            )
        return smooth_ratio(weights[label], weights[GOOD] + weights[BAD])

    for _ in range(200):
        expected_good = sum(
            vote_counts[votes] * p_good for votes, p_good in posteriors.items()
        )
        model = LabelModel(
            max(0.5, smooth_ratio(expected_good, sum(vote_counts.values()))),
            tuple(
                RuleAccuracy(fit_accuracy(i, GOOD), fit_accuracy(i, BAD))
                for i in range(n_rules)
            ),
        )
        previous, posteriors = posteriors, {
            votes: model.probability(votes) for votes in posteriors
        }
        if all(abs(posteriors[votes] - previous[votes]) < 1e-6 for votes in posteriors):
            break
    return model


def classify_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    min_probability: float = 0.5,
    carry: Sequence[str] = ("*",),
) -> tuple[DataFrame, LabelModel]:
    """Fit a label model on all documents and return the classified documents and the model.

    The output has the ``carry`` columns, the ``text_signals``, ``votes`` (one per rule),
    ``p_good``, ``base_failed`` and ``kept``. A document is kept if it passes the hard filter and
    ``p_good`` is at least ``min_probability``. Null or empty text has no words and fails the filter.

    Ids are ignored and rows are not deduplicated. Texts are not truncated, new columns overwrite
    existing columns of the same name, and empty input produces empty output.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"there must be 1 to {MAX_RULES} rules")
    signals = expand_struct(docs, text_signals(text_or_empty()), carry)
    with_votes = store(signals, "signals").withColumn(
        "votes", array(*(r.vote() for r in rules))
    )
    vote_counts = with_votes.groupBy("votes").count().collect()
    model = fit_label_model(
        {tuple(votes): count for votes, count in vote_counts}, len(rules)
    )
    scored = with_votes.withColumns(
        {
            "p_good": model.probability_column(col("votes")),
            "base_failed": expr(BASE_FAILURE),
        }
    )
    passes_quality = ~col("base_failed") & (col("p_good") >= min_probability)
    return scored.withColumn("kept", passes_quality), model
