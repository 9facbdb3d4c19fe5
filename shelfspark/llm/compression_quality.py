"""Compression-based quality scoring: text compresses better with a dictionary of similar text.

One zstandard dictionary is trained on good text and one on bad. A text's *saving* is the number of
bytes saved per input byte by using the good dictionary instead of the bad one. A logistic model,
fitted on held-out labelled texts, converts the saving to a probability. The fit uses balanced class
weights, so the score does not depend on the class distribution of the labels.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, octet_length

from shelfspark.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    broadcast_by_value,
    text_or_empty,
    expand_struct,
)

# A dictionary only helps at the start of a frame, so texts are compressed in blocks of this size.
_BLOCK_BYTES = 2048
_DICTIONARY_BYTES = 110 * 1024


class CompressionModel(NamedTuple):
    """The two dictionaries and a linear model mapping the saving to the log odds of "good"."""

    bad: bytes
    good: bytes
    intercept: float = 0.0
    slope: float = 0.0

    def savings(self, texts: Iterable[bytes]) -> np.ndarray:
        """Compute the saving over each full text, or 0 for an empty text."""
        bad_compressor = _make_compressor(self.bad)
        good_compressor = _make_compressor(self.good)

        def compute_saving(text: bytes) -> float:
            bytes_saved = (
                len(bad_compressor.compress(block))
                - len(good_compressor.compress(block))
                for block in _split_blocks(text)
            )
            return sum(bytes_saved) / max(len(text), 1)

        return np.fromiter(map(compute_saving, texts), float)

    def probabilities(self, savings: np.ndarray) -> np.ndarray:
        """Convert savings to the probability that each text is good."""
        return _logistic(self.intercept + self.slope * savings)


def fit_compression_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 6000,
    max_bytes: int = 24 * 2**20,
) -> CompressionModel:
    """Fit the model on a sample of the documents whose ``labels`` have a ``quality`` of 0 or 1.

    Distinct, untruncated texts are sampled by text hash, up to ``max_rows`` and ``max_bytes``. Two
    thirds train the dictionaries and one third is held out for calibration. Null IDs and labels are
    ignored, and conflicting labels resolve to 0 (bad). If there is no labelled text, every score
    is 0.5.
    """
    sample = _sample_labeled_texts(docs, labels, max_rows, max_bytes)
    calibration_set = sample[2::3]
    training_set = sample[0::3] + sample[1::3]
    model = CompressionModel(
        *(
            _train_dictionary(
                [text for text, label in training_set if label == quality]
            )
            for quality in (0, 1)
        )
    )
    savings = model.savings(text for text, _ in calibration_set)
    intercept, slope = _calibrate(
        savings, np.array([label for _, label in calibration_set])
    )
    return model._replace(intercept=intercept, slope=slope)


def score_quality(docs: DataFrame, model: CompressionModel) -> DataFrame:
    """Add each text's ``saving`` and its ``score``, the probability that it is good.

    Scores depend only on the text. Null or empty texts are scored with a saving of 0. Texts are
    never truncated, the new columns overwrite any of the same name, and empty input gives no rows.
    """
    broadcast_model = broadcast_by_value(docs.sparkSession, model)

    @arrow_udf("saving DOUBLE, score DOUBLE")
    def score(texts: pa.Array) -> pa.Array:
        savings = broadcast_model.value.savings(text.as_py() for text in texts)
        scores = broadcast_model.value.probabilities(savings)
        return pa.StructArray.from_arrays([savings, scores], ["saving", "score"])

    return expand_struct(docs, score(text_or_empty().cast("binary")))


def _sample_labeled_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> list[tuple[bytes, int]]:
    """Sample on keys and sizes first, then fetch the texts, to avoid shuffling the corpus text."""
    valid_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy(col("doc_id").alias("id"))
        .agg(F.min("quality").alias("label"))
    )
    candidates = (
        docs.select(*document_key(), octet_length(text_or_empty()).alias("bytes"))
        .join(valid_labels, "id")
        .groupBy("digest", "bytes")
        .agg(F.min("id").alias("id"), F.min("label").alias("label"))
        .orderBy("digest")
        .take(max_rows)
    )
    labels_by_key, remaining_bytes = {}, max_bytes
    for row in candidates:
        if row.bytes <= remaining_bytes:
            labels_by_key[row.id, row.digest] = row.label
            remaining_bytes -= row.bytes
    keys = docs.sparkSession.createDataFrame(
        list(labels_by_key), "id BIGINT, digest BIGINT"
    )
    texts = docs.select(*document_key(), text_or_empty().cast("binary").alias("text"))
    sampled_rows = (
        texts.join(broadcast(keys), DOCUMENT_KEY_COLUMNS)
        .dropDuplicates(DOCUMENT_KEY_COLUMNS)
        .collect()
    )
    sampled_rows.sort(key=lambda row: row.digest)
    return [
        (bytes(row.text), labels_by_key[row.id, row.digest]) for row in sampled_rows
    ]


def _split_blocks(text: bytes) -> Iterator[bytes]:
    return (
        text[start : start + _BLOCK_BYTES]
        for start in range(0, len(text), _BLOCK_BYTES)
    )


def _train_dictionary(texts: Sequence[bytes]) -> bytes:
    """Train a zstandard dictionary, or use the raw texts if there is too little data to train."""
    if sum(map(len, texts)) <= _DICTIONARY_BYTES:
        return b"\n".join(texts)
    samples = [block for text in texts for block in _split_blocks(text)]
    return zstandard.train_dictionary(_DICTIONARY_BYTES, samples, k=256, d=8).as_bytes()


def _make_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary), write_dict_id=False
    )


def _calibrate(savings: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling with Newton's method and return the intercept and slope.

    Label smoothing keeps the coefficients finite when the classes are perfectly separable.
    """
    n_good = labels.sum()
    n_bad = len(labels) - labels.sum()
    targets = np.where(labels == 1, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    features = np.column_stack([np.ones(len(savings)), savings])
    weights = np.zeros(2)
    sample_weights = len(labels) / np.where(labels == 1, n_good, n_bad)

    def loss(trial_weights: np.ndarray) -> float:
        return sample_weights @ (
            np.logaddexp(0, features @ trial_weights)
            - targets * (features @ trial_weights)
        )

    for _ in range(100):
        probs = _logistic(features @ weights)
        hessian = features.T * (
            sample_weights * probs * (1 - probs)
        ) @ features + 1e-9 * np.eye(2)
        step = np.linalg.solve(
            hessian, features.T @ (sample_weights * (targets - probs))
        )
        while loss(weights + step) > loss(weights):
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-9:
            break
    return float(weights[0]), float(weights[1])


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
