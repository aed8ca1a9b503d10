"""A character-level convolutional network that classifies a string together with its surrounding context.

One convolutional layer is followed by max-over-time pooling (Kim, EMNLP 2014) and a linear layer that outputs a logit.
Long strings are processed in overlapping windows and are never truncated.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from pushback.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges
from pushback.llm.learning import Adam, sigmoid

_FILTERS, _WIDTH, _WINDOW = 48, 5, 48
_CONV_POSITIONS = _WINDOW - _WIDTH + 1
_WINDOW_BATCH_SIZE = 512
EPOCHS = 4
_BATCH = 64
_RATE = 0.02
_PENALTY = 1e-4

# A symbol is either padding or a character (ASCII or "other"), with separate id ranges for the context and the value.
_ALPHABET_SIZE = 129
_AROUND = 1
_INSIDE = 1 + _ALPHABET_SIZE
_SYMBOLS = 1 + 2 * _ALPHABET_SIZE
_CHARACTER_CLASSES = (
    r"[0-9]",
    r"[a-f]",
    r"[a-z]",
    r"[A-Z]",
    r"[aeiouAEIOU]",
    r"\s",
    r"[^\w\s]",
    r"(?s).",
)


def _build_input_channels() -> np.ndarray:
    """Build one row per symbol: a down-weighted one-hot encoding plus character class indicators."""
    classes = [
        [bool(re.match(regex, chr(code))) for regex in _CHARACTER_CLASSES]
        for code in range(_ALPHABET_SIZE)
    ]
    class_channels = np.pad(np.kron(np.eye(2), classes), ((1, 0), (0, 0)))
    return np.hstack([0.5 * np.eye(_SYMBOLS), class_channels]).astype(np.float32)


_CHANNELS = _build_input_channels()


class Example(NamedTuple):
    before: str
    value: str
    after: str


LabelledExamples = Sequence[tuple[Example, bool]]


@dataclass(frozen=True)
class Windows:
    """Examples encoded as fixed-width rows of symbols. Example `e` spans `counts[e]` rows starting at `first[e]`."""

    symbols: np.ndarray
    counts: np.ndarray
    log_lengths: np.ndarray

    @classmethod
    def of(cls, examples: Sequence[Example]) -> "Windows":
        lengths = np.array(
            [[len(part) for part in example] for example in examples], np.int64
        ).reshape(-1, 3)
        code_points = np.frombuffer(
            "".join(map("".join, examples)).encode("utf-32-le"), np.uint32
        )
        symbol_offsets = np.repeat(
            np.tile([_AROUND, _INSIDE, _AROUND], len(examples)), lengths.ravel()
        )
        total_lengths = lengths.sum(axis=1)
        counts = total_lengths // _CONV_POSITIONS + 1
        starts = lengths_to_offsets(counts * _CONV_POSITIONS + _WIDTH - 1)
        padded = np.zeros(starts[-1] + _WINDOW, np.int16)
        padded[concat_ranges(starts[:-1], total_lengths)] = (
            np.minimum(code_points, _ALPHABET_SIZE - 1) + symbol_offsets
        )
        window_starts = np.repeat(
            starts[:-1], counts
        ) + _CONV_POSITIONS * concat_ranges(np.zeros_like(counts), counts)
        symbols = np.lib.stride_tricks.sliding_window_view(padded, _WINDOW)[
            window_starts
        ]
        return cls(symbols, counts, np.log((lengths[:, 1] + 1) / 20))

    @property
    def first(self) -> np.ndarray:
        return lengths_to_offsets(self.counts)[:-1]

    def take(self, indices: np.ndarray) -> "Windows":
        counts = self.counts[indices]
        return Windows(
            self.symbols[concat_ranges(self.first[indices], counts)],
            counts,
            self.log_lengths[indices],
        )


class CharacterNetwork:
    """A character-level CNN for binary classification.

    `parameters` holds the filters, their biases, and the output weights (one per filter, one for length, and a bias).
    """

    def __init__(self, seed: int = 0):
        self._seed = seed
        rng = np.random.default_rng(seed)
        filters = rng.normal(0, 0.1, (_WIDTH, _CHANNELS.shape[1], _FILTERS)).astype(
            np.float32
        )
        self.parameters = [
            filters,
            np.zeros(_FILTERS),
            rng.normal(0, 0.1, _FILTERS + 2),
        ]

    def flat_parameters(self) -> np.ndarray:
        return np.concatenate([param.ravel() for param in self.parameters])

    def set_flat_parameters(self, values: np.ndarray) -> None:
        for param, start in zip(
            self.parameters,
            lengths_to_offsets([param.size for param in self.parameters]),
        ):
            param.flat = values[start : start + param.size]

    def _responses(self, symbols: np.ndarray) -> np.ndarray:
        """Compute the convolution: each filter's response at every position of every window."""
        symbol_weights = _CHANNELS @ self.parameters[0]
        responses = symbol_weights[0].take(symbols[:, :_CONV_POSITIONS], axis=0)
        for offset in range(1, _WIDTH):
            responses += symbol_weights[offset].take(
                symbols[:, offset : offset + _CONV_POSITIONS], axis=0
            )
        return responses

    def _strongest(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Max-pool each window, returning every filter's maximum response and its position."""
        window_max, window_argmax = [], []
        for start in range(0, len(symbols), _WINDOW_BATCH_SIZE):
            responses = self._responses(symbols[start : start + _WINDOW_BATCH_SIZE])
            window_max.append(responses.max(axis=1))
            window_argmax.append(responses.argmax(axis=1).astype(np.int8))
        return np.concatenate(window_max), np.concatenate(window_argmax)

    def _hidden(self, pooled: np.ndarray, windows: Windows) -> np.ndarray:
        return np.column_stack(
            [
                np.maximum(pooled + self.parameters[1], 0),
                windows.log_lengths,
                np.ones(len(pooled)),
            ]
        )

    def logits(self, windows: Windows) -> np.ndarray:
        window_max = np.zeros((len(windows.symbols), _FILTERS), np.float32)
        for start in range(0, len(window_max), _WINDOW_BATCH_SIZE):
            batch = slice(start, start + _WINDOW_BATCH_SIZE)
            window_max[batch] = self._responses(windows.symbols[batch]).max(axis=1)
        return (
            self._hidden(np.maximum.reduceat(window_max, windows.first), windows)
            * self.parameters[2]
        ).sum(axis=1)

    def gradients(self, windows: Windows, labels: np.ndarray) -> list[np.ndarray]:
        """Return the mean log loss gradient for each parameter. Filters backpropagate only through their argmax."""
        window_max, window_argmax = self._strongest(windows.symbols)
        pooled = np.maximum.reduceat(window_max, windows.first)
        hidden = self._hidden(pooled, windows)
        d_logits = (sigmoid(hidden @ self.parameters[2]) - labels) / len(labels)
        d_pooled = (
            d_logits[:, None]
            * self.parameters[2][:_FILTERS]
            * (hidden[:, :_FILTERS] > 0)
        )

        filter_ids = np.arange(_FILTERS)
        is_max = window_max == pooled[parent_indices(windows.counts)]
        best_window = np.maximum.reduceat(
            is_max * np.arange(len(window_max))[:, None], windows.first
        )
        best_position = window_argmax[best_window, filter_ids]
        d_weights = np.zeros((_WIDTH, _SYMBOLS * _FILTERS), np.float32)
        for offset in range(_WIDTH):
            flat_indices = (
                windows.symbols[best_window, best_position + offset].astype(np.int64)
                * _FILTERS
                + filter_ids
            )
            d_weights[offset] = np.bincount(
                flat_indices.ravel(), d_pooled.ravel(), _SYMBOLS * _FILTERS
            )
        return [
            _CHANNELS.T @ d_weights.reshape(_WIDTH, _SYMBOLS, _FILTERS),
            d_pooled.sum(axis=0),
            d_logits @ hidden,
        ]

    def train_epoch(self, examples: LabelledExamples, epoch: int) -> None:
        """Train for one epoch on shuffled mini-batches. The initial learning rate decays linearly over `EPOCHS`."""
        windows = Windows.of([example for example, _ in examples])
        labels = np.array([label for _, label in examples], bool)
        order = np.random.default_rng([self._seed, epoch]).permutation(len(labels))
        batches = [
            order[start : start + _BATCH] for start in range(0, len(order), _BATCH)
        ]
        optimizer = Adam(self.parameters, _RATE * (1 - epoch / EPOCHS), len(batches))
        for batch in batches:
            gradients = self.gradients(windows.take(batch), labels[batch])
            optimizer.step(
                [
                    gradient + _PENALTY * param
                    for gradient, param in zip(gradients, self.parameters)
                ]
            )
