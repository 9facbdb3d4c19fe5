"""Detect credentials in text using known patterns and statistical randomness tests.

The null hypothesis for every long token is that it is random. A token is cleared only when the
tests in ``randomness`` reject it, so a false discovery leaves a secret in the data. The
Benjamini-Hochberg procedure controls the false discovery rate across the corpus. It runs separately
for each encoding and length bucket because the tests have more power on longer tokens.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    ceil,
    coalesce,
    col,
    concat,
    create_map,
    explode,
    floor,
    greatest,
    lit,
    log10,
    log2,
    struct,
    substr,
    substring,
    try_element_at,
    when,
)

from shelfspark.llm.frames import store, text_or_empty, expand_struct
from shelfspark.llm.randomness import infer_encoding, score_most_random_candidate

# Entries are (kind, regex, minimum length). The last capture group is the secret value.
SECRET_PATTERNS = (
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    ("access", r"(AKIA[A-Z0-9]+)", 16),
    ("hex", r"([0-9a-f]{32,})", 32),
)
RANDOM_KIND = "random"

_SECRET_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "encoding": pa.string(),
        "p_value": pa.float64(),
    }
)
_SECRETS_SCHEMA = "ARRAY<STRUCT<kind: STRING, start: INT, end: INT, encoding: STRING, p_value: DOUBLE>>"

# Log-scale p-value histogram: buckets per factor of ten, and the minimum p-values are clamped to.
_STEPS, _LEAST_P_VALUE = 20, 1e-15


def find_secrets(
    docs: DataFrame,
    min_length: int = 20,
    false_discovery_rate: float = 0.02,
    carry: Sequence[str] = ("*",),
    whole_matches: bool = False,
) -> DataFrame:
    """Return the ``carry`` columns and a ``secrets`` array of findings ordered by start, then kind.

    Each finding has a ``kind`` and ``start`` and ``end`` character offsets. ``SECRET_PATTERNS``
    matches are leftmost and non-overlapping within a kind. A token of at least ``min_length``
    characters that is not cleared is reported as 'random' with its ``encoding`` and ``p_value``,
    even if it also matches a pattern. An assignment's span covers only its value, unless
    ``whole_matches`` is set, in which case it starts at the key name.

    Null or empty text has no findings. Ids are ignored and rows are not deduplicated. Texts are not
    truncated, any existing ``secrets`` column is overwritten, and empty input produces empty output.
    """

    @arrow_udf(_SECRETS_SCHEMA)
    def scan(texts: pa.Array) -> pa.Array:
        return _scan_texts(texts, min_length, whole_matches)

    candidates = struct(scan(text_or_empty()).alias("secrets"))
    scanned = store(expand_struct(docs, candidates, carry), "secrets")
    thresholds = _compute_clearing_thresholds(scanned, false_discovery_rate)

    def is_secret(finding: Column) -> Column:
        is_cleared = _step(finding.p_value) <= try_element_at(
            thresholds, _stratum(finding)
        )
        return ~coalesce(is_cleared, lit(False))

    return scanned.withColumn("secrets", F.filter("secrets", is_secret))


def redact(text: Column, secrets: Column, mask: str = "[SECRET]") -> Column:
    """Replace each finding in ``text`` with ``mask``, merging overlapping findings."""

    def make_state(redacted: Column, end: Column) -> Column:
        return struct(redacted.alias("done"), end.alias("end"))

    def mask_finding(acc: Column, finding: Column) -> Column:
        gap_text = substring(text, acc.end + 1, finding.start - acc.end)
        redacted = when(finding.start >= acc.end, concat(acc.done, gap_text, lit(mask)))
        return make_state(redacted.otherwise(acc.done), greatest(acc.end, finding.end))

    def append_remainder(acc: Column) -> Column:
        return concat(acc.done, substr(text, acc.end + 1))

    return aggregate(
        secrets, make_state(lit(""), lit(0)), mask_finding, append_remainder
    )


def _scan_texts(texts: pa.Array, min_length: int, whole_matches: bool) -> pa.Array:
    findings: list[list[tuple]] = [[] for _ in range(len(texts))]
    for kind, pattern, min_secret_length in SECRET_PATTERNS:
        for row, match in _matches(texts, pattern):
            if len(match[match.lastindex]) >= min_secret_length:
                start, end = match.span(0 if whole_matches else match.lastindex)
                findings[row].append((kind, start, end, None, None))
    for row, token_match in _matches(texts, f"[A-Za-z0-9+/_-]{{{min_length},}}"):
        for token in _iter_candidate_tokens(token_match, min_length):
            test_result = score_most_random_candidate(token[0], min_length)
            findings[row].append((RANDOM_KIND, *token.span(), *test_result))
    sorted_findings = [
        sorted(row_findings, key=lambda f: f[1]) for row_findings in findings
    ]
    return pa.array(sorted_findings, pa.list_(_SECRET_TYPE))


def _matches(texts: pa.Array, pattern: str) -> Iterator[tuple[int, re.Match]]:
    """Yield (row index, match) pairs, prefiltering rows with Arrow's faster regex engine."""
    compiled = re.compile(pattern, re.ASCII)
    for row in pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist():
        for match in compiled.finditer(texts[row].as_py()):
            yield row, match


def _iter_candidate_tokens(match: re.Match, min_length: int) -> Iterator[re.Match]:
    """Yield the match, or its long segments split on + or / if it mixes alphabets (e.g. a path)."""
    if infer_encoding(match[0]):
        yield match
    else:
        yield from re.compile(f"[^+/]{{{min_length},}}").finditer(
            match.string, *match.span()
        )


def _stratum(finding: Column) -> Column:
    """Build a stratum key from the encoding and length bucket (two buckets per power of two)."""
    length_bucket = floor(2 * log2(finding.end - finding.start))
    return concat(finding.encoding, lit(":"), length_bucket.cast("string"))


def _step(p_value: Column) -> Column:
    """Return the p-value's log-scale bucket, rounding up so that no extra tokens are cleared."""
    return ceil(_STEPS * log10(greatest(p_value, lit(_LEAST_P_VALUE))))


def _compute_clearing_thresholds(scanned: DataFrame, fdr: float) -> Column:
    """Map each stratum to the highest p-value bucket cleared by Benjamini-Hochberg.

    The map is collected on the driver and has at most a few hundred entries.
    """
    finding = col("found")
    window = Window.partitionBy("stratum")
    rank = F.sum("count").over(window.orderBy("step"))
    n_tests = F.sum("count").over(window)
    thresholds = (
        scanned.select(explode("secrets").alias("found"))
        .filter(finding.kind == RANDOM_KIND)
        .groupBy(
            _stratum(finding).alias("stratum"), _step(finding.p_value).alias("step")
        )
        .count()
        .withColumn("clears", F.pow(10.0, col("step") / _STEPS) <= fdr * rank / n_tests)
        .filter("clears")
        .groupBy("stratum")
        .max("step")
        .collect()
    )
    entries = (lit(value) for row in thresholds for value in row)
    return create_map(*entries).cast("MAP<STRING, BIGINT>")
