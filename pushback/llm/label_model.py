"""Estimate labeller accuracy from agreement, without ground truth (Dawid and Skene, Applied Statistics 1979).

Different labellers detect different kinds of junk. With a single junk class, the rarer kinds would be mistaken for
false positives on clean texts, so the model has one clean class and as many junk classes as the votes support.
"""

from dataclasses import dataclass

import numpy as np

from pushback.llm.labellers import CLEAN, JUNK

# Prior: a labeller accepts nearly all clean texts and detects half of the junk. Its strength is given as a
# pseudo-count of votes. The prior prevents a corpus with no junk from being split into two classes.
_BELIEVED_ON_CLEAN = 0.95
_BELIEVED_ON_JUNK = 0.5
_BELIEF_VOTES = 20
_MAX_STEPS, _TOLERANCE = 500, 1e-9


@dataclass(frozen=True)
class LabelModel:
    """Class proportions and each labeller's junk vote rate per class. Class 0 is the clean class."""

    shares: np.ndarray
    junk_rates: np.ndarray

    @property
    def clean_share(self) -> float:
        return self.shares[0]

    @property
    def accuracy_on_clean(self) -> np.ndarray:
        return 1 - self.junk_rates[0]

    @property
    def accuracy_on_junk(self) -> np.ndarray:
        return np.average(self.junk_rates[1:], axis=0, weights=self.shares[1:])

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, max_kinds: int = 4
    ) -> "LabelModel":
        """Fit by expectation-maximisation on distinct vote patterns, where `counts` is the number of texts with each.

        Each new junk class is initialised from the texts still classified as clean despite junk votes, and is kept if
        it improves the Bayesian information criterion.
        """
        clean_weights = 0.5 ** (votes == JUNK).sum(axis=1)

        def fit_with_extra_class(responsibilities: np.ndarray) -> "LabelModel":
            clean = responsibilities[:, 0]
            junk = responsibilities[:, 1:]
            return cls._converge(
                votes,
                counts,
                np.column_stack(
                    [clean * clean_weights, junk, clean * (1 - clean_weights)]
                ),
            )

        model = fit_with_extra_class(np.ones((len(votes), 1)))
        for _ in range(1, max_kinds):
            candidate = fit_with_extra_class(model._memberships(votes))
            if candidate._evidence(votes, counts) <= model._evidence(votes, counts):
                break
            model = candidate
        return model

    @classmethod
    def _converge(
        cls, votes: np.ndarray, counts: np.ndarray, responsibilities: np.ndarray
    ) -> "LabelModel":
        is_junk_vote = votes == JUNK
        has_voted = (votes == JUNK) | (votes == CLEAN)
        prior_rates = np.full((responsibilities.shape[1], 1), _BELIEVED_ON_JUNK)
        prior_rates[0] = 1 - _BELIEVED_ON_CLEAN
        for _ in range(_MAX_STEPS):
            soft_counts = responsibilities.T * counts
            rates = (soft_counts @ is_junk_vote + _BELIEF_VOTES * prior_rates) / (
                soft_counts @ has_voted + _BELIEF_VOTES
            )
            clamped_rates = np.maximum(rates, rates[0])
            model = cls(
                (soft_counts.sum(axis=1) + 1) / (counts.sum() + len(soft_counts)),
                clamped_rates,
            )
            previous = responsibilities
            responsibilities = model._memberships(votes)
            if np.abs(responsibilities - previous).max(initial=0) < _TOLERANCE:
                break
        return model

    def _log_chances(self, votes: np.ndarray) -> np.ndarray:
        junk_vote_log_probs = (votes == JUNK) @ np.log(self.junk_rates).T
        return (
            np.log(self.shares)
            + junk_vote_log_probs
            + (votes == CLEAN) @ np.log1p(-self.junk_rates).T
        )

    def _memberships(self, votes: np.ndarray) -> np.ndarray:
        log_joint = self._log_chances(votes)
        return np.exp(log_joint - np.logaddexp.reduce(log_joint, axis=1, keepdims=True))

    def _evidence(self, votes: np.ndarray, counts: np.ndarray) -> float:
        log_likelihood = counts @ np.logaddexp.reduce(self._log_chances(votes), axis=1)
        return (
            log_likelihood
            - (self.junk_rates.size + self.shares.size) * np.log1p(counts.sum()) / 2
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that each text is clean given its votes. Abstentions are ignored."""
        return self._memberships(votes)[:, 0]
