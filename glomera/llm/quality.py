"""Classify text quality by comparing compressed sizes under two Zstandard dictionaries.

One dictionary is trained on good texts and one on bad. Texts are compressed in short blocks, so that the
dictionaries affect the end of a text as much as its start. Logistic regression maps the normalised size difference
to a probability. The compression ratio is a second feature, because a highly repetitive text compresses well
without either dictionary, which makes its size difference uninformative.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glomera.llm.arrays import rebatch_by_size
from glomera.llm.corpus import doc_id, valid_utf8_text
from glomera.llm.tasks import map_batches

_BLOCK_BYTES = 2048
_COMPRESSION_LEVEL = 5
_NUM_FOLDS = 3
# Zstandard needs much more training text than the size of the dictionary.
_TEXT_PER_DICTIONARY_BYTE = 8
_MIN_DICTIONARY_BYTES = 4096


@dataclass(frozen=True)
class CompressionClassifier:
    """Quality classifier holding the (bad, good) compression dictionaries and the calibration weights."""

    dictionaries: tuple[bytes, bytes]
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        sample_rows: int = 4000,
        sample_bytes: int = 16 * 2**20,
        dictionary_bytes: int = 2**17,
    ) -> "CompressionClassifier":
        """Train on ``labels`` (``doc_id``, ``quality`` 0 or 1; rows with other values or nulls are ignored).

        Uses a deterministic random sample per class, limited to ``sample_rows`` ids and ``sample_bytes`` of
        distinct, untruncated texts. Calibration uses out-of-fold features. With fewer than two classes, every
        text gets the same score, which is 0.5 if there are no labels.
        """
        sample = _sample_labelled_texts(docs, labels, sample_rows, sample_bytes)
        features, y_true = [], []
        for fold in range(_NUM_FOLDS):
            train_texts = [
                [text for i, text in enumerate(texts) if i % _NUM_FOLDS != fold]
                for texts in sample
            ]
            compressors = _build_compressors(
                _train_dictionaries(train_texts, dictionary_bytes)
            )
            for label, texts in enumerate(sample):
                features.append(
                    _compute_compression_features(texts[fold::_NUM_FOLDS], compressors)
                )
                y_true += [label] * len(features[-1])
        return cls(
            _train_dictionaries(sample, dictionary_bytes),
            _fit_platt_scaling(np.vstack(features), np.array(y_true)),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` and ``size_difference`` for every row, including duplicates.

        ``score`` is the probability of good quality, or 0 for a null or empty text. ``size_difference`` is
        (bad - good) / (bad + good) of the compressed sizes.
        """
        dictionaries = self.dictionaries
        weights = self.weights

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            compressors = _build_compressors(dictionaries)
            for batch in rebatch_by_size(batches):
                texts = batch["text"].to_pylist()
                features = _compute_compression_features(texts, compressors)
                scores = np.where(
                    [bool(text) for text in texts], _sigmoid(features @ weights), 0.0
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "score": scores,
                        "size_difference": features[:, 1],
                    }
                )

        texts = docs.select(
            doc_id().alias("doc_id"), valid_utf8_text().cast("binary").alias("text")
        )
        return map_batches(
            texts, score_batches, "doc_id long, score double, size_difference double"
        )


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> list[list[bytes]]:
    """Return samples of the bad and the good texts, each in deterministic random order."""
    texts = docs.select(
        doc_id().alias("doc_id"), valid_utf8_text().cast("binary").alias("text")
    )
    matched_labels = labels.select(doc_id().alias("doc_id"), "quality").join(
        texts.select("doc_id"), "doc_id", "left_semi"
    )
    bad_labels, good_labels = (
        matched_labels.filter(F.col("quality") == label)
        .distinct()
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
        for label in (0, 1)
    )
    sampled = texts.join(
        F.broadcast(bad_labels.unionByName(good_labels)), "doc_id"
    ).select("quality", "text")
    sampled = (
        sampled.filter(F.length("text").between(1, max_bytes))
        .distinct()
        .withColumn("turn", F.xxhash64("text"))
    )
    cumulative_bytes = F.sum(F.length("text")).over(
        Window.partitionBy("quality").orderBy("turn")
    )
    rows = (
        sampled.withColumn("bytes_so_far", cumulative_bytes)
        .filter(F.col("bytes_so_far") <= max_bytes)
        .collect()
    )
    rows.sort(key=lambda row: row.turn)
    return [
        [bytes(row.text) for row in rows if row.quality == label] for label in (0, 1)
    ]


def _split_into_blocks(text: bytes) -> list[bytes]:
    n_blocks = -(-len(text) // _BLOCK_BYTES)
    return [
        text[len(text) * block // n_blocks : len(text) * (block + 1) // n_blocks]
        for block in range(n_blocks)
    ]


def _train_dictionaries(
    sample: Sequence[Sequence[bytes]], max_bytes: int
) -> tuple[bytes, bytes]:
    """Train one dictionary per class, both of the same size to avoid bias from class imbalance."""
    min_class_bytes = min(sum(map(len, texts)) for texts in sample)
    size = min(max_bytes, min_class_bytes // _TEXT_PER_DICTIONARY_BYTE)

    def train_dictionary(texts: Sequence[bytes]) -> bytes:
        if size < _MIN_DICTIONARY_BYTES:
            return b"".join(texts)[: min(min_class_bytes, max_bytes)]
        blocks = [block for text in texts for block in _split_into_blocks(text)]
        return zstandard.train_dictionary(
            size, blocks, k=200, d=6, split_point=1.0, level=_COMPRESSION_LEVEL
        ).as_bytes()

    return train_dictionary(sample[0]), train_dictionary(sample[1])


def _build_compressors(dictionaries: Iterable[bytes]) -> list[zstandard.ZstdCompressor]:
    return [
        zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL,
            zstandard.ZstdCompressionDict(dictionary),
            write_dict_id=False,
        )
        for dictionary in dictionaries
    ]


def _compute_compression_features(
    texts: Sequence[bytes], compressors: Sequence[zstandard.ZstdCompressor]
) -> np.ndarray:
    """Return one row per text: intercept, normalised size difference, and smallest size relative to the raw size."""
    sizes = np.ones((len(texts), 3))
    for column, compressor in enumerate(compressors):
        sizes[:, column] += [
            sum(len(compressor.compress(block)) for block in _split_into_blocks(text))
            for text in texts
        ]
    sizes[:, 2] += [len(text) for text in texts]
    bad_size, good_size, raw_size = sizes.T
    return np.column_stack(
        [
            np.ones(len(texts)),
            (bad_size - good_size) / (bad_size + good_size),
            sizes.min(axis=1) / raw_size,
        ]
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _fit_platt_scaling(features: np.ndarray, y_true: np.ndarray) -> np.ndarray:
    """Fit Platt scaling with Newton's method. Smoothed targets keep the weights finite for separable classes."""
    n_good = y_true.sum()
    n_bad = len(y_true) - y_true.sum()
    weights = np.zeros(features.shape[1])
    if not n_good or not n_bad:
        weights[0] = np.log((n_good + 1) / (n_bad + 1))
        return weights
    targets = np.where(y_true == 1, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    ridge = 1e-4 * np.eye(len(weights))

    def loss(candidate: np.ndarray) -> float:
        logits = features @ candidate
        return (
            np.logaddexp(0, logits) - targets * logits
        ).sum() + candidate @ ridge @ candidate / 2

    for _ in range(100):
        predicted = _sigmoid(features @ weights)
        hessian = (features.T * predicted * (1 - predicted)) @ features + ridge
        step = np.linalg.solve(
            hessian, features.T @ (predicted - targets) + ridge @ weights
        )
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-8:
            break
    return weights
