"""A text quality classifier based on two compression dictionaries.

One zstandard dictionary is trained on good text and one on bad. A document compresses better with
the dictionary of its own class, and logistic calibration maps the bytes saved per input byte to the
probability that it is good. The model is fitted on a bounded sample; scoring processes each full
text map-side, without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from topupwatch.llm.tasks import make_batch_udf
from topupwatch.session import scratch_tables

BAD, GOOD = 0, 1
DICTIONARY_BYTES = 64 << 10
# A dictionary helps most at the start of its input, so compress in chunks to cover the whole text.
CHUNK_BYTES = 1024
_COMPRESSION_LEVEL = 3
# Text size at which the compression signal and the short-text prior carry equal weight.
_PRIOR_BYTES = 100
_NUM_FOLDS = 5


@dataclass(frozen=True)
class CompressionClassifier:
    """A fitted model: the (bad, good) compression dictionaries and the calibration weights."""

    dictionaries: tuple[bytes, bytes]
    weights: tuple[float, ...]

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``score`` (probability that the text is good) and ``predicted`` (1 if score >= 0.5).

        The score depends only on the text. Null and empty texts get the short-text prior.
        Duplicate rows are preserved, as are other columns unless an output column shares their name.
        """

        def predict_proba(texts: pa.Array) -> pa.Array:
            encoded = texts.cast(pa.large_binary()).to_pylist()
            return pa.array(
                _sigmoid(_compute_features(self.dictionaries, encoded) @ self.weights)
            )

        scored = docs.withColumn(
            "score", make_batch_udf(predict_proba, "double")(text_col)
        )
        return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    rows_per_label: int = 4000,
    bytes_per_label: int = 8 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> CompressionClassifier:
    """Fit a classifier on the documents that ``labels`` marks as good (1) or bad (0).

    Each class is sampled by id hash, up to ``rows_per_label`` documents and ``bytes_per_label``
    bytes of text. Calibration uses out-of-fold compressed sizes, since a dictionary overfits its
    training texts. Rows with a null id, text or label are ignored, and duplicate rows count once.
    If only one class has examples, all scores are biased toward it; with no examples, all scores
    are 0.5.
    """
    examples = _sample_training_examples(
        docs.select(col(id_col).alias("id"), col(text_col).alias("text")),
        labels.select(
            col(id_col).alias("id"), col(label_col).cast("int").alias("label")
        ),
        rows_per_label,
        bytes_per_label,
    )
    features, y_true = [], []
    for fold in range(_NUM_FOLDS):
        train_set = [
            example for i, example in enumerate(examples) if i % _NUM_FOLDS != fold
        ]
        held_out = examples[fold::_NUM_FOLDS]
        features.append(
            _compute_features(
                _train_dictionaries(train_set), [data for _, data in held_out]
            )
        )
        y_true += [label for label, _ in held_out]
    weights = _fit_platt_scaling(np.concatenate(features), np.array(y_true))
    return CompressionClassifier(_train_dictionaries(examples), tuple(weights.tolist()))


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> list[tuple[int, bytes]]:
    """Sample ``(label, text)`` pairs, selecting ids first so only sampled texts are transferred."""
    labeled = (
        labels.distinct().join(docs, "id", "semi").withColumn("rank", xxhash64("id"))
    )
    bad_ids, good_ids = (
        labeled.filter(col("label") == label).orderBy("rank").limit(max_rows)
        for label in (BAD, GOOD)
    )
    with scratch_tables(docs.sparkSession, "classifier-sample") as write_scratch:
        sample = docs.filter("text IS NOT NULL").join(
            broadcast(bad_ids.union(good_ids)), "id"
        )
        sample = write_scratch(
            sample.selectExpr("label", "xxhash64(id, label, text) AS key", "text")
        )
        sizes = sample.select("key", "label", octet_length("text")).distinct()
        remaining_bytes = {BAD: max_bytes, GOOD: max_bytes}
        keys = []
        for key, label, size in sizes.orderBy("key").take(2 * max_rows):
            if size <= remaining_bytes[label]:
                remaining_bytes[label] -= size
                keys.append(key)
        capped_sample = sample.filter(
            f"key IN ({', '.join(map(str, keys)) or 'NULL'})"
        ).distinct()
        return [
            (label, text.encode()) for label, _, text in sorted(capped_sample.collect())
        ]


def _pieces(data: bytes) -> list[bytes]:
    n_chunks = math.ceil(len(data) / CHUNK_BYTES)
    return [
        data[len(data) * k // n_chunks : len(data) * (k + 1) // n_chunks]
        for k in range(n_chunks)
    ]


def _train_dictionaries(examples: Sequence[tuple[int, bytes]]) -> tuple[bytes, bytes]:
    def train(texts: Iterable[bytes]) -> bytes:
        chunks = [chunk for data in texts for chunk in _pieces(data)]
        if sum(map(len, chunks)) <= DICTIONARY_BYTES:
            return b"".join(chunks)
        return zstandard.train_dictionary(
            DICTIONARY_BYTES,
            chunks,
            k=200,
            d=8,
            split_point=1.0,
            level=_COMPRESSION_LEVEL,
        ).as_bytes()

    bad_dict, good_dict = (
        train(data for label, data in examples if label == target)
        for target in (BAD, GOOD)
    )
    return bad_dict, good_dict


def _compute_features(
    dictionaries: tuple[bytes, bytes], texts: Sequence[bytes]
) -> np.ndarray:
    """Return per-text features: the good dictionary's relative savings, prior weight, intercept."""
    compress_bad, compress_good = (
        zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL,
            zstandard.ZstdCompressionDict(dictionary),
            write_dict_id=False,
        ).compress
        for dictionary in dictionaries
    )
    bytes_saved = [
        sum(
            len(compress_bad(chunk)) - len(compress_good(chunk))
            for chunk in _pieces(data)
        )
        for data in texts
    ]
    sizes = np.array([len(data) for data in texts]) + _PRIOR_BYTES
    return np.column_stack(
        [bytes_saved / sizes, _PRIOR_BYTES / sizes, np.ones(len(texts))]
    )


def _fit_platt_scaling(features: np.ndarray, y_true: np.ndarray) -> np.ndarray:
    """Fit Platt scaling: logistic regression on labels with add-one smoothing."""
    n_good = y_true.sum()
    targets = np.where(
        y_true == GOOD, (n_good + 1) / (n_good + 2), 1 / (len(y_true) - n_good + 2)
    )
    ridge = np.diag([1e-5, 1e-2, 1e-5])
    weights = np.zeros(features.shape[1])
    for _ in range(50):
        probs = _sigmoid(features @ weights)
        hessian = (features.T * probs * (1 - probs)) @ features + ridge
        weights -= np.linalg.solve(
            hessian, features.T @ (probs - targets) + ridge @ weights
        )
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
