"""Tests for quality scoring by rule voting and by compression. All junk text is synthetic."""

import random
from collections import Counter
from math import exp

import pytest
import zstandard

from shelfspark.llm import text_signals
from shelfspark.llm.compression_quality import fit_compression_model, score_quality
from shelfspark.llm.quality_rules import (
    ABSTAIN,
    BAD,
    GOOD,
    fit_label_model,
    classify_quality,
)
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, collect_sorted, generate_prose


def generate_junk_text(seed, n_words):
    return generate_prose(seed, n_words).replace(" ", ["### ", " | "][seed % 2])


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id BIGINT, quality INT").coalesce(1)


@pytest.mark.parametrize("hash_bits", [33, 3])
def test_counts_are_exact_despite_hash_collisions(spark, monkeypatch, hash_bits):
    monkeypatch.setattr(text_signals, "_START_BITS", 64 - hash_bits)
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("ab#é😀  \n\t\x0b\xa0", k=rng.randrange(60)))
        for _ in range(300)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "x y z " * 20_000,
        generate_prose(1, 50_000),
    ]
    classified_df, _ = classify_quality(documents(spark, texts))
    actual = collect_sorted(
        classified_df,
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert actual == list(map(plain.quality_counts, texts))


def test_non_adjacent_punctuation_is_not_counted_as_a_run(spark):
    classified_df, _ = classify_quality(
        documents(spark, ["!a! ! Éa B7 ??? x##y 42", "plain words"])
    )
    assert collect_sorted(classified_df, "n_mark_runs", "n_capitals", "n_digits") == [
        (2, 2, 3),
        (0, 0, 0),
    ]


def test_label_model_recovers_accuracies_without_labels():
    rng = random.Random(2)
    accuracies = [0.95, 0.9, 0.8, 0.7, 0.5]
    pattern_counts = Counter()
    for _ in range(40_000):
        true_label = GOOD if rng.random() < 0.7 else BAD
        votes = (
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies
        )
        pattern_counts[
            tuple(vote if rng.random() < 0.8 else ABSTAIN for vote in votes)
        ] += 1
    model = fit_label_model(pattern_counts, len(accuracies))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    for fitted, accuracy in zip(model.accuracies, accuracies):
        assert fitted == pytest.approx((accuracy, accuracy), abs=0.03)
    assert model.probability((GOOD, GOOD, GOOD, BAD, BAD)) > 0.9
    assert model.probability((BAD, BAD, ABSTAIN, GOOD, GOOD)) < 0.1


@pytest.mark.parametrize("junk_texts", [0, 30])
def test_rejects_junk_and_keeps_prose(spark, junk_texts):
    texts = [generate_prose(n, 60 + n) for n in range(150)] + [
        generate_junk_text(n, 90) for n in range(junk_texts)
    ]
    classified_df, _ = classify_quality(
        documents(spark, [*texts, generate_prose(0, 49), None])
    )
    assert collect_sorted(classified_df, "kept") == [(True,)] * 150 + [(False,)] * (
        junk_texts + 2
    )


def test_classification_matches_label_model_fitted_on_all_documents(spark):
    texts = [generate_prose(n, 60 + n) for n in range(60)] + [
        generate_junk_text(n, 40 + n) for n in range(20)
    ]
    texts += [generate_prose(n, 80).upper() for n in range(5)] + [
        generate_prose(n, 50) + " 1" * n for n in range(60)
    ]
    rows = classify_quality(documents(spark, texts))[0].collect()
    model = fit_label_model(
        Counter(tuple(row.votes) for row in rows), len(rows[0].votes)
    )
    for row in rows:
        joint_good = model.good_share
        joint_bad = 1 - model.good_share
        for vote, (sensitivity, specificity) in zip(row.votes, model.accuracies):
            if vote != ABSTAIN and sensitivity + specificity > 1:
                joint_good *= sensitivity if vote == GOOD else 1 - sensitivity
                joint_bad *= specificity if vote == BAD else 1 - specificity
        assert row.p_good == pytest.approx(joint_good / (joint_good + joint_bad))
        assert row.kept == (joint_good >= joint_bad and not row.base_failed)


def test_compression_scores_match_reference(spark):
    texts = [
        generate_junk_text(n, 700) if n % 8 == 0 else generate_prose(n, 700)
        for n in range(80)
    ] + EDGE_CASE_TEXTS
    docs = documents(spark, texts)
    model = fit_compression_model(
        docs, make_labels_df(spark, [(n, int(n % 8 > 0)) for n in range(80)])
    )

    def get_compressed_size(data, dictionary):
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        compress = zstandard.ZstdCompressor(
            dict_data=zstd_dict, write_dict_id=False
        ).compress
        return sum(
            len(compress(data[offset : offset + 2048]))
            for offset in range(0, len(data), 2048)
        )

    for text, (score,) in zip(
        texts, collect_sorted(score_quality(docs, model), "score"), strict=True
    ):
        data = (text or "").encode()
        savings_ratio = (
            get_compressed_size(data, model.bad) - get_compressed_size(data, model.good)
        ) / max(len(data), 1)
        assert score == pytest.approx(
            1 / (1 + exp(-model.intercept - model.slope * savings_ratio))
        )
    assert fit_compression_model(docs.limit(0), make_labels_df(spark, [(1, 1)])) == (
        b"",
        b"",
        0,
        0,
    )


def test_compression_model_classifies_unseen_documents_using_full_text(spark):
    texts = [
        generate_junk_text(n, 300) if n % 3 == 0 else generate_prose(n, 300)
        for n in range(300)
    ]
    docs = documents(
        spark,
        [
            *texts,
            generate_prose(1, 2000) + generate_junk_text(2, 50_000),
            generate_prose(3, 50_000),
        ],
    )
    labels = [(n, int(n % 3 > 0)) for n in range(200)] + [
        (0, 1),
        (None, 1),
        (250, None),
    ]
    model = fit_compression_model(docs, make_labels_df(spark, labels), max_rows=180)
    assert model == fit_compression_model(
        docs.repartition(5), make_labels_df(spark, labels), max_rows=180
    )
    scores = [score for (score,) in collect_sorted(score_quality(docs, model), "score")]
    assert [s > 0.5 for s in scores[200:]] == [n % 3 > 0 for n in range(200, 300)] + [
        False,
        True,
    ]


@pytest.mark.parametrize(
    ("known", "score"), [([], 0.5), ([(n, 1) for n in range(7)], 0.75)]
)
def test_falls_back_to_prior_with_too_few_labels(spark, known, score):
    docs = documents(spark, EDGE_CASE_TEXTS)
    scored_df = score_quality(
        docs, fit_compression_model(docs, make_labels_df(spark, known))
    )
    assert (
        collect_sorted(scored_df, "score")[:2]
        == [(pytest.approx(score, abs=0.01),)] * 2
    )
