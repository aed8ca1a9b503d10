"""Detect credentials in documents.

Three regex rules detect the obvious cases. Broader patterns generate further candidates, and a character-level CNN
classifies each candidate in context. The network only adds spans: rule matches are always reported.
"""

import math
import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pushback.llm.batches import add_columns, utf8_bytes
from pushback.llm.char_cnn import CharacterNetwork, Example, Windows
from pushback.llm.cnn_training import count_logits, train_network
from pushback.llm.learning import sigmoid
from pushback.llm.secret_examples import generate_synthetic_examples
from pushback.sources.scratch import workspace

CONTEXT_CHARACTERS = 20
LEARNED = "learned"

# Maps each kind to a pattern whose group 1 captures the secret, and the secret's minimum length.
RULES = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
KINDS = (*RULES, LEARNED)

# Candidate patterns: values assigned to credential-like names, passwords in URLs, and long tokens.
_NAMED_VALUE = r"""(?i:pwd|pass|key|auth|credential|secret|token)\w{0,12}["']? *[:=] *["']?([^\s"',;]{6,})"""
_URL_PASSWORD = r"://[^\s:/@]+:([^\s/@]{6,})@"
_LONG_TOKEN = r"([\w+/-][\w+/.-]{10,}[\w+/-]={0,2})"
# To exclude ordinary words, a long token must contain a digit or a lowercase-to-uppercase transition.
_NON_WORD_HINT = r"[0-9]|[a-z][A-Z]"
# Texts that don't match this have no rule matches or candidates, so they skip the Python regex scan.
_PREFILTER_PATTERN = _NON_WORD_HINT + r"|[:=]|AKIA|[a-f]{32}"

# Candidates known to be benign: numbers, dates, IP addresses, UUIDs and hostnames.
_BENIGN_PATTERN = r"[\d.+/-]+|[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}|([a-z0-9-]+\.)+(com|org|net|edu|gov)"

_HOLDOUT_MODULUS = 4
_CALIBRATION_STEPS = 50
_CALIBRATION_STEP_SIZES = (1, 1 / 2, 1 / 8, 1 / 64)


class _Finding(NamedTuple):
    """A matched span in code point offsets (end exclusive), with the corresponding network input."""

    kind: str
    start: int
    end: int
    example: Example


def _scan_text(text: str) -> Iterator[_Finding]:
    """Yield rule matches and candidates. Candidates have the kind `LEARNED`."""

    def make_finding(kind: str, match: re.Match, span_group: int) -> _Finding:
        start, end = match.span(1)
        before = text[max(start - CONTEXT_CHARACTERS, 0) : start]
        after = text[end : end + CONTEXT_CHARACTERS]
        return _Finding(kind, *match.span(span_group), Example(before, match[1], after))

    for kind, (pattern, min_length) in RULES.items():
        matches = re.finditer(pattern, text, re.ASCII)
        yield from (
            make_finding(kind, match, 0)
            for match in matches
            if len(match[1]) >= min_length
        )
    for pattern in (_NAMED_VALUE, _URL_PASSWORD):
        yield from (
            make_finding(LEARNED, match, 1)
            for match in re.finditer(pattern, text, re.ASCII)
        )
    for match in re.finditer(_LONG_TOKEN, text, re.ASCII):
        if re.search(_NON_WORD_HINT, match[1], re.ASCII):
            yield make_finding(LEARNED, match, 1)


def _scan_batch(texts: pa.Array) -> dict[int, list[_Finding]]:
    row_indices = pc.indices_nonzero(
        pc.match_substring_regex(texts.cast(pa.large_binary()), _PREFILTER_PATTERN)
    )
    candidate_texts = zip(row_indices.to_pylist(), utf8_bytes(texts.take(row_indices)))
    return {
        row: list(_scan_text(text.decode(errors="replace")))
        for row, text in candidate_texts
    }


def labelled_findings(docs: DataFrame) -> DataFrame:
    """Extract training rows from a corpus, with columns `before`, `value`, `after` and `is_secret`.

    Rule matches are labelled positive, candidates in a known benign format negative, and other candidates are dropped.
    """

    def label_batch(texts: pa.Array) -> list:
        labelled = [[] for _ in range(len(texts))]
        for row, findings in _scan_batch(texts).items():
            secrets = {
                finding.example for finding in findings if finding.kind != LEARNED
            }
            benign = {
                finding.example
                for finding in findings
                if re.fullmatch(_BENIGN_PATTERN, finding.example.value)
            }
            labelled[row] = [
                (*example, example in secrets) for example in sorted(secrets | benign)
            ]
        return [labelled]

    schema = "findings array<struct<before: string, value: string, after: string, is_secret: boolean>>"
    return add_columns(docs.select("text"), ["text"], schema, label_batch).select(
        F.inline("findings")
    )


def _fit_platt_scaling(
    logits: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit the slope and intercept that calibrate held-out logits (Platt, 1999), using Newton's method."""
    n_secrets = counts[labels].sum()
    n_benign = counts[~labels].sum()
    targets = np.where(labels, (n_secrets + 1) / (n_secrets + 2), 1 / (n_benign + 2))
    inputs, coeffs = np.column_stack([logits, np.ones(len(logits))]), np.zeros(2)

    def loss(coeffs: np.ndarray) -> float:
        return counts @ (np.logaddexp(0, inputs @ coeffs) - targets * (inputs @ coeffs))

    for _ in range(_CALIBRATION_STEPS):
        fitted = sigmoid(inputs @ coeffs)
        hessian = (inputs.T * counts * fitted * (1 - fitted)) @ inputs + 1e-6 * np.eye(
            2
        )
        step = np.linalg.solve(hessian, inputs.T @ (counts * (fitted - targets)))
        # Use a line search, because a full Newton step can overshoot under severe class imbalance.
        coeffs = min(
            (coeffs - step_size * step for step_size in _CALIBRATION_STEP_SIZES),
            key=loss,
        )
    return coeffs


def recall_threshold(
    secret_probabilities: np.ndarray, min_recall: float, counts: np.ndarray | int = 1
) -> float:
    """Return the highest threshold, capped at 0.5, expected to achieve `min_recall` on unseen secrets.

    Assumes they are distributed like the held-out ones. `counts` gives the number of secrets with each probability.
    """
    order = np.argsort(secret_probabilities)
    counts = np.broadcast_to(counts, len(secret_probabilities))
    allowed_misses = math.floor((1 - min_recall) * (counts.sum() + 1) + 1e-9)
    if not allowed_misses:
        return 0.0
    return float(
        min(
            secret_probabilities[order][
                np.searchsorted(counts[order].cumsum(), allowed_misses)
            ],
            0.5,
        )
    )


@dataclass(frozen=True)
class SecretModel:
    """A trained network, its calibration coefficients, and the probability threshold for reporting a candidate."""

    network: CharacterNetwork
    calibration: np.ndarray
    threshold: float

    @classmethod
    def fit(
        cls,
        findings: DataFrame | None = None,
        min_recall: float = 0.99,
        findings_per_shard: int = 4000,
        n_synthetic_examples: int = 12_000,
    ) -> "SecretModel":
        """Train on `findings`, which has the schema of `labelled_findings`, plus the built-in synthetic examples.

        Every distinct row is used, regardless of length; only rows with a null value or label are dropped. Spark trains
        on shards of about `findings_per_shard` rows. A quarter of the values are held out, and all rows with those
        values are used to calibrate the network and select the threshold.
        """
        if not 0 < min_recall <= 1:
            raise ValueError("min_recall must be above 0 and at most 1")
        if findings_per_shard < 1:
            raise ValueError("findings_per_shard must be at least 1")
        synthetic_train, synthetic_holdout = [], []
        for example, label in generate_synthetic_examples(
            n_synthetic_examples, CONTEXT_CHARACTERS
        ):
            bucket = zlib.crc32(example.value.encode()) % _HOLDOUT_MODULUS
            (synthetic_train if bucket else synthetic_holdout).append((example, label))

        with workspace() as materialize:
            train_df = holdout_df = None
            if findings is not None:
                example_cols = (
                    F.col(name).cast("string").alias(name) for name in Example._fields
                )
                examples_df = findings.select(
                    *example_cols, F.col("is_secret").cast("boolean").alias("label")
                )
                examples_df = materialize(
                    examples_df.dropna(subset=["value", "label"]).fillna("").distinct()
                )
                is_holdout = (
                    F.crc32(F.col("value").cast("binary")) % _HOLDOUT_MODULUS == 0
                )
                train_df, holdout_df = examples_df.filter(
                    ~is_holdout
                ), examples_df.filter(is_holdout)
            network = train_network(train_df, synthetic_train, findings_per_shard)
            histogram = sorted(
                (*key, n)
                for key, n in count_logits(
                    network, holdout_df, synthetic_holdout
                ).items()
            )

        logits, labels, counts = np.array(histogram, float).reshape(-1, 3).T
        is_secret = labels == 1
        calibration = _fit_platt_scaling(logits, is_secret, counts)
        secret_probabilities = sigmoid(np.polyval(calibration, logits[is_secret]))
        return cls(
            network,
            calibration,
            recall_threshold(secret_probabilities, min_recall, counts[is_secret]),
        )

    def probabilities(self, examples: Sequence[Example]) -> np.ndarray:
        return sigmoid(
            np.polyval(self.calibration, self.network.logits(Windows.of(examples)))
        )

    def _spans(
        self, findings: Sequence[_Finding], probabilities: Iterator[float]
    ) -> list[tuple]:
        """Return one text's rule matches, plus candidates that meet the threshold and aren't within another span."""
        spans, max_end = [], 0
        sorted_findings = sorted(
            zip(findings, probabilities), key=lambda pair: (pair[0].start, -pair[0].end)
        )
        for (kind, start, end, _), probability in sorted_findings:
            if kind != LEARNED or (probability >= self.threshold and end > max_end):
                spans.append((kind, start, end, probability))
                max_end = max(max_end, end)
        return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))

    def scan(self, docs: DataFrame) -> DataFrame:
        """Add `secrets`: the spans detected in the whole text, sorted by start offset and then in `KINDS` order.

        A span has a `kind`, zero-based `start` and `end` code point offsets (end exclusive), and the network's
        `probability`. A rule's span is its whole match, so an assignment includes the variable name. Each rule yields
        its leftmost non-overlapping matches, but different kinds may overlap. A null or empty text has no spans.
        """

        def detect_spans(texts: pa.Array) -> list:
            findings_by_row = _scan_batch(texts)
            examples = [
                finding.example
                for findings in findings_by_row.values()
                for finding in findings
            ]
            probabilities = iter(self.probabilities(examples).tolist())
            return [
                [
                    self._spans(findings_by_row.get(row, ()), probabilities)
                    for row in range(len(texts))
                ]
            ]

        schema = "secrets array<struct<kind: string, start: long, end: long, probability: double>>"
        return add_columns(docs, ["text"], schema, detect_spans)


def scan_secrets(docs: DataFrame, model: SecretModel | None = None) -> DataFrame:
    """Run `SecretModel.scan` on `docs`. If no model is given, train one on the rule-labelled findings in `docs`."""
    return (model or SecretModel.fit(labelled_findings(docs))).scan(docs)
