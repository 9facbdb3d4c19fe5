"""Tests for secret detection and redaction. All credentials are synthetic."""

import random
import re
import uuid
from hashlib import sha256
from math import ceil, floor, log2, log10

import pytest
from pyspark.sql.functions import col

from shelfspark.llm import queries, randomness
from shelfspark.llm.secret_scan import find_secrets, redact
from tests.brute_force.tables import group_by
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, collect_sorted, generate_prose


def generate_random_string(rng, encoding, length):
    return "".join(rng.choices(randomness.ALPHABETS[encoding], k=length))


def test_pattern_matches_are_leftmost_and_use_character_offsets(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        f'😀é API_KEY" : \'{"ab12" * 8}\' and Passwd=short, token=password=12345678',
        f"AKIA{'X' * 11} AKIA{'X' * 12} xAKIAAKIA{'7' * 16} {'f' * 31} {'f' * 33}G",
        "ſecret=12345678 toKen=12345678 secret\t=12345678 secret:\n12345678",
        f"{generate_prose(1, 100_000)} apikey=abcdefgh",
    ]
    rows = collect_sorted(find_secrets(documents(spark, texts)), "secrets")
    pattern_matches = [
        [secret[:3] for secret in secrets if secret.kind != "random"]
        for (secrets,) in rows
    ]
    assert pattern_matches == list(map(plain.pattern_secrets, texts))


def test_flags_random_tokens_but_not_long_identifiers(spark):
    rng = random.Random(3)
    encodings = ["hex_upper", "base32", "base36", "base62", "base64", "base64url"]
    keys = [
        generate_random_string(rng, rng.choice(encodings), rng.choice([24, 40, 64]))
        for _ in range(300)
    ]
    words = "get set user name account settings handler factory request default value list".split()
    identifiers = [
        separator.join(rng.sample(words, 6)) for separator in ["", "_", "-", "/"] * 60
    ]
    identifiers += [
        "".join(rng.sample(words, 7)).upper(),
        "0123456789" * 4,
        "Ab1" * 12,
        "=" * 30,
    ]
    docs = documents(spark, [f"see {token} here" for token in keys + identifiers])
    flagged = [
        bool(secrets) for (secrets,) in collect_sorted(find_secrets(docs), "secrets")
    ]
    assert sum(flagged[: len(keys)]) >= 0.97 * len(keys)
    assert sum(flagged[len(keys) :]) <= 0.02 * len(identifiers)


def test_detection_of_prefixed_hyphenated_and_alphabetic_keys_matches_reference(spark):
    rng = random.Random(6)
    key_generators = [
        lambda: f"key_{generate_random_string(rng, 'base36', 32)}",
        lambda: str(uuid.UUID(int=rng.getrandbits(128), version=4)),
        lambda: generate_random_string(rng, "letters", 32),
        lambda: "-".join(
            generate_random_string(rng, "base36_upper", 5) for _ in range(5)
        ),
    ]
    words = "get set user name account settings handler request default list".split()
    identifiers = [
        separator.join(rng.sample(words, 7)) for separator in ["", "_", "-"] * 50
    ]
    tokens = (
        [generate_key() for generate_key in key_generators for _ in range(200)]
        + identifiers
        + [*map(str.upper, identifiers)]
    )
    texts = [f"é {token}, again: {token}" for token in tokens]

    rows = collect_sorted(find_secrets(documents(spark, texts)), "secrets")

    flagged = [bool(secrets) for (secrets,) in rows]
    assert min(sum(flagged[start : start + 200]) for start in range(0, 800, 200)) >= 190
    assert sum(flagged[800:]) <= 6
    candidates = [
        (doc_id, *token.span(), *randomness.score_most_random_candidate(token[0], 20))
        for doc_id, text in enumerate(texts)
        for token in re.finditer(r"[\w-]{20,}", text)
    ]
    expected = set()
    for group in group_by(
        candidates, lambda c: (c[3], floor(2 * log2(c[2] - c[1])))
    ).values():
        rounded_p_values = [
            10 ** (ceil(20 * log10(max(candidate[4], 1e-15))) / 20)
            for candidate in group
        ]
        significant_p_values = (
            p
            for rank, p in enumerate(sorted(rounded_p_values), 1)
            if p <= 0.02 * rank / len(group)
        )
        threshold = max(significant_p_values, default=0)
        expected |= {
            candidate
            for candidate, p_value in zip(group, rounded_p_values)
            if p_value > threshold
        }
    assert {
        (doc_id, *secret[1:])
        for doc_id, (secrets,) in enumerate(rows)
        for secret in secrets
    } == expected


@pytest.mark.parametrize("encoding", ["hex", "base64"])
def test_random_token_p_values_are_approximately_uniform(encoding):
    rng = random.Random(4)
    p_values = [
        randomness.randomness_p_value(
            generate_random_string(rng, encoding, 48), encoding
        )
        for _ in range(3000)
    ]
    for alpha in (0.01, 0.1, 0.5):
        assert sum(p <= alpha for p in p_values) / 3000 == pytest.approx(
            alpha, rel=0.2, abs=0.01
        )


def test_each_randomness_test_detects_its_target_pattern():
    assert randomness.uniformity_p_value("aaab" * 8, "abcdefgh") < 1e-6
    assert randomness.runs([0, 15] * 16, 16) < 1e-6
    assert randomness.serial_correlation_p_value(list(range(40))) < 1e-6
    assert randomness.chi_squared_tail(3.841, 1) == pytest.approx(0.05, abs=1e-4)
    assert randomness.chi_squared_tail(18.307, 10) == pytest.approx(0.05, abs=1e-4)


def test_overlapping_findings_are_redacted_once(spark):
    docs = documents(
        spark, [f"é token={'ab12' * 8}xyz, AKIA{'Q' * 16}.", "clean", None]
    )
    redacted_df = find_secrets(docs).withColumn(
        "text", redact(col("text"), col("secrets"))
    )
    assert collect_sorted(redacted_df, "text") == [
        ("é token=[SECRET], [SECRET].",),
        ("clean",),
        (None,),
    ]


def test_reported_assignment_span_starts_at_variable_name(spark, tmp_path):
    text = f'é Token = "{"ab12" * 8}" password=short'
    documents(spark, [text]).write.parquet(f"{tmp_path}/documents.parquet")
    (row,) = queries.secret_spans(spark, str(tmp_path)).collect()
    assert row[1:5] == (1, 0, 1, sha256(b"assign:2:43,hex:11:43").hexdigest())
