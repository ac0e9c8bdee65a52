"""Estimate the accuracy of noisy labelling rules without ground truth (Dawid and Skene, 1979).

Votes are assumed conditionally independent given a document's class, good or bad.
Expectation-maximisation alternates between estimating each document's probability of being good and
each rule's accuracy. Documents with identical votes are indistinguishable to the model, so it is
fitted on vote pattern counts.
"""

from dataclasses import dataclass

import numpy as np

GOOD, ABSTAIN, BAD = 1, 0, -1

# Prior pseudo-counts initialise the estimate, prevent label switching, and avoid fitting a spurious
# bad class on a small or entirely clean corpus. A bad document fails only some checks, so each rule
# is expected to miss half of the bad documents.
_PRIOR_DOCUMENTS = 20
_PRIOR_GOOD_FRACTION = 0.8
_PRIOR_ACCURACY_ON_GOOD = 0.98
_PRIOR_ACCURACY_ON_BAD = 0.5

_TOLERANCE = 1e-9
_MAX_ITERATIONS = 1000


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents and each rule's per-class accuracy."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    @property
    def prior_log_odds(self) -> float:
        return float(np.log(self.good_share / (1 - self.good_share)))

    def evidence(self, vote: int) -> np.ndarray:
        """Return each rule's log-likelihood ratio (good versus bad) for ``vote``."""
        if vote == GOOD:
            return np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        return np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each row of votes."""
        log_ratios = sum((votes == vote) * self.evidence(vote) for vote in (GOOD, BAD))
        return 1 / (1 + np.exp(-self.prior_log_odds - log_ratios.sum(axis=1)))


def fit_label_model(patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit a maximum a posteriori model to vote ``patterns`` (one per row) and their ``counts``."""

    def estimate_accuracy(
        class_counts: np.ndarray, correct_vote: int, prior: float
    ) -> np.ndarray:
        n_correct = (class_counts[:, None] * (patterns == correct_vote)).sum(axis=0)
        n_votes = (class_counts[:, None] * (patterns != ABSTAIN)).sum(axis=0)
        return (n_correct + _PRIOR_DOCUMENTS * prior) / (n_votes + _PRIOR_DOCUMENTS)

    def estimate_model(good_counts: np.ndarray, bad_counts: np.ndarray) -> LabelModel:
        good_pseudo_count = _PRIOR_DOCUMENTS * _PRIOR_GOOD_FRACTION
        return LabelModel(
            (good_counts.sum() + good_pseudo_count)
            / (good_counts.sum() + bad_counts.sum() + _PRIOR_DOCUMENTS),
            estimate_accuracy(good_counts, GOOD, _PRIOR_ACCURACY_ON_GOOD),
            estimate_accuracy(bad_counts, BAD, _PRIOR_ACCURACY_ON_BAD),
        )

    model = estimate_model(0.0 * counts, 0.0 * counts)
    posterior = model.posterior(patterns)
    for _ in range(_MAX_ITERATIONS):
        model = estimate_model(counts * posterior, counts * (1 - posterior))
        prev_posterior = posterior
        posterior = model.posterior(patterns)
        if np.abs(posterior - prev_posterior).max(initial=0) < _TOLERANCE:
            break
    return model
