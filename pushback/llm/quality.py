"""A weakly supervised quality classifier that needs no manual labels.

Heuristic labellers vote on every document. Expectation-maximisation estimates each labeller's accuracy from the vote
pattern counts, which gives every document a probability of being clean. These soft labels are used to train a
logistic regression on hashed features, which then scores the corpus (as in Ratner et al., NeurIPS 2016).
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pushback.errors import IncompleteDatasetError
from pushback.llm.arrays import mix64, parent_indices, concat_ranges
from pushback.llm.batches import (
    add_columns,
    list_array,
    matrix_to_list_array,
    utf8_bytes,
)
from pushback.llm.label_model import LabelModel
from pushback.llm.labellers import (
    LABELLERS,
    Labeller,
    apply_labellers,
    echo_share,
    repeated_trigram_share,
)
from pushback.llm.learning import Adam, minibatches, sigmoid
from pushback.llm.packing import pack_columns, unpack_columns
from pushback.llm.words import NON_SPACE, Words
from pushback.sources import files
from pushback.sources.scratch import materialized

_BUCKET_BITS = 16
_BUCKETS = 1 << _BUCKET_BITS
# Added to the word count when averaging word features, to limit the influence of each word in a short text.
_SMOOTHING_WORDS = 10
_STEPS = 400
_BATCH_DOCS = 128
_RATE = 0.5
_PENALTY = 1e-5

# Byte classes for word-shape features; any other byte is its own class.
_SHAPE_CLASSES = np.frombuffer(
    re.sub(
        rb"\d",
        b"0",
        re.sub(rb"[A-Z]", b"A", re.sub(rb"[a-z\x80-\xFF]", b"a", bytes(range(256)))),
    ),
    np.uint8,
).astype(np.uint64)
_MAX_SHAPE_LENGTH = 15
_REPETITION_MEASURES = (echo_share, repeated_trigram_share)
_REPETITION_STEPS = 8


def _extract_features(words: Words) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Return (document index, bucket, value) arrays for the hashed unigram, word-shape and repetition features."""
    shapes = (
        np.minimum(words.ends - words.starts, _MAX_SHAPE_LENGTH).view(np.uint64) // 3
    )
    data = np.frombuffer(words.data, np.uint8)
    for positions in (words.starts, words.ends - 2, words.ends - 1):
        shapes = shapes << 8 | _SHAPE_CLASSES[data[positions]]
    word_to_doc = parent_indices(words.counts)
    doc_indices = np.arange(len(words.counts))
    word_weights = np.repeat(1 / (words.counts + _SMOOTHING_WORDS), words.counts)
    feature_groups = [
        (word_to_doc, words.hashes, word_weights),
        (word_to_doc, shapes, word_weights),
    ]
    for measure in _REPETITION_MEASURES:
        values = measure(words)
        feature_groups.append(
            (doc_indices, (values * _REPETITION_STEPS).astype(np.uint64), values)
        )
    return [
        (
            row_indices,
            (mix64(feature_keys, seed) >> 64 - _BUCKET_BITS).view(np.int64),
            values,
        )
        for seed, (row_indices, feature_keys, values) in enumerate(feature_groups)
    ]


def _build_sparse_rows(words: Words) -> list[pa.ListArray]:
    """Return each document's sparse feature vector: its distinct buckets and their summed values."""
    doc_indices, buckets, values = map(np.concatenate, zip(*_extract_features(words)))
    flat_indices, inverse = np.unique(
        doc_indices * _BUCKETS + buckets, return_inverse=True
    )
    offsets = np.searchsorted(flat_indices, np.arange(len(words.counts) + 1) * _BUCKETS)
    sums = np.bincount(inverse, values).astype(np.float32)
    return [
        list_array(offsets, (flat_indices % _BUCKETS).astype(np.int32)),
        list_array(offsets, sums),
    ]


def _fit_scorer(
    buckets: pa.ListArray, values: pa.ListArray, targets: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit an L2-regularised logistic regression on sparse rows with soft labels, and return its weights and bias."""
    offsets = buckets.offsets.to_numpy()
    buckets = buckets.values.to_numpy()
    values = values.values.to_numpy()
    weights, bias = np.zeros(_BUCKETS), np.zeros(1)
    optimizer = Adam([weights, bias], _RATE, _STEPS, epsilon=1e-4)
    for batch in minibatches(
        len(targets), _BATCH_DOCS, _STEPS, np.random.default_rng(0)
    ):
        lengths = offsets[batch + 1] - offsets[batch]
        doc_indices = parent_indices(lengths)
        positions = concat_ranges(offsets[batch], lengths)
        logits = bias + np.bincount(
            doc_indices, weights[buckets[positions]] * values[positions], len(batch)
        )
        errors = (sigmoid(logits) - targets[batch]) / len(batch)
        gradient = np.bincount(
            buckets[positions], errors[doc_indices] * values[positions], _BUCKETS
        )
        optimizer.step([gradient + _PENALTY * weights, errors.sum(keepdims=True)])
    return weights, bias.item()


def _vote_matrix(table: pa.Table, n_labellers: int) -> np.ndarray:
    return table["votes"].combine_chunks().flatten().to_numpy().reshape(-1, n_labellers)


@dataclass(frozen=True)
class QualityModel:
    """A linear scorer over hashed features, and the label model that produced its training labels."""

    label_model: LabelModel
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labellers: Sequence[Labeller] = LABELLERS,
        max_training_docs: int = 20_000,
        max_training_words: int = 5_000_000,
    ) -> "QualityModel":
        """Fit the label model on the votes for all documents, and the scorer on a bounded sample.

        The sample is the distinct texts with the smallest hashes, up to either limit, so it doesn't depend on ids,
        order or partitioning. Only the sample and the vote patterns (at most 3 ** len(labellers)) are collected.
        """

        def compute_votes(texts: pa.Array) -> list:
            words = Words(utf8_bytes(texts), NON_SPACE)
            return [
                matrix_to_list_array(apply_labellers(words, labellers)),
                words.counts,
            ]

        def build_examples(texts: pa.Array) -> list:
            words = Words(utf8_bytes(texts), NON_SPACE)
            return [
                matrix_to_list_array(apply_labellers(words, labellers)),
                *_build_sparse_rows(words),
            ]

        df = docs.select(F.xxhash64("text").alias("lot"), "text")
        with materialized(
            add_columns(
                df, ["text"], "votes array<byte>, n_words long", compute_votes
            ).drop("text")
        ) as votes_df:
            non_empty = votes_df.filter("n_words > 0")
            patterns = non_empty.groupBy("votes").count().toArrow()
            candidates = (
                non_empty.select("lot", "n_words")
                .distinct()
                .orderBy("lot")
                .limit(max_training_docs)
                .toArrow()
            )
        votes = _vote_matrix(patterns, len(labellers))
        order = np.lexsort(votes.T)
        label_model = LabelModel.fit(votes[order], patterns["count"].to_numpy()[order])

        sizes = np.minimum(candidates["n_words"].to_numpy(), _BUCKETS)
        max_hash = (
            candidates["lot"]
            .to_numpy()[np.cumsum(sizes) - sizes < max_training_words]
            .max(initial=-(2**63))
        )
        sample = df.filter(
            (F.col("lot") <= int(max_hash)) & F.col("text").rlike(r"\S")
        ).dropDuplicates(["lot"])
        schema = "votes array<byte>, buckets array<int>, values array<float>"
        examples = (
            add_columns(sample, ["text"], schema, build_examples)
            .drop("text")
            .toArrow()
            .sort_by("lot")
        )
        targets = label_model.posterior(_vote_matrix(examples, len(labellers)))
        features = (examples[name].combine_chunks() for name in ("buckets", "values"))
        return cls(label_model, *_fit_scorer(*features, targets))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file, so that later batches can be scored consistently."""
        if files.exists(spark, path):
            raise FileExistsError(f"{path} exists already")
        label_model = {
            name: values.tolist() for name, values in vars(self.label_model).items()
        }
        files.write_json(
            spark,
            path,
            {
                "label_model": label_model,
                "weights": self.weights.tolist(),
                "bias": self.bias,
            },
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load a saved model. Its scores are identical to the original's."""
        saved = files.read_json(spark, path)
        if saved is None:
            raise IncompleteDatasetError(
                f"{path} is missing or was not written to the end"
            )
        label_model = LabelModel(
            **{name: np.array(values) for name, values in saved["label_model"].items()}
        )
        return cls(label_model, np.array(saved["weights"]), saved["bias"])

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        words = Words(texts, NON_SPACE)
        logits = np.full(len(texts), self.bias)
        for doc_indices, buckets, values in _extract_features(words):
            logits += np.bincount(
                doc_indices, self.weights[buckets] * values, len(texts)
            )
        return np.where(words.counts > 0, sigmoid(logits), 0.0)

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add `quality_score`, the probability that the whole text is clean, and the `kept` flag.

        The threshold is inclusive. Null, empty or blank texts score 0, and identical texts get the same score.
        """

        def score_batch(texts: pa.Array) -> list:
            scores = self.probabilities(utf8_bytes(texts))
            return [scores, scores >= threshold]

        return add_columns(
            docs, ["text"], "quality_score double, kept boolean", score_batch
        )


def drop_low_quality(
    docs: DataFrame, model: QualityModel | None = None, threshold: float = 0.5
) -> DataFrame:
    """Drop documents scoring below `threshold`, returning only the input columns. By default, fit a model on `docs`."""
    return unpack_columns(
        (model or QualityModel.fit(docs))
        .score(pack_columns(docs), threshold)
        .filter("kept")
    )
