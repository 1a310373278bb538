"""A generative label model for noisy, correlated labeling functions (LFs), fitted with few or no ground-truth labels.

The true label is a latent variable. Given the label, each vote depends on at most one other, and these dependencies
form the forest that maximizes conditional mutual information (Chow and Liu, 1968; Friedman, Geiger and Goldszmidt,
1997), so redundant LFs are not double-counted. Expectation-maximization (EM) refits both the forest and the vote
rates in every iteration.
"""

import math
from dataclasses import dataclass

import numpy as np

STEPS, TOLERANCE = 100, 1e-5
# Prior vote rates of an LF for labels 0 and 1. The prior has the weight of one row per label, and breaks the symmetry
# between the two latent classes.
PRIOR_RATES = np.array([0.02, 0.3])
NO_PARENT = -1


@dataclass(frozen=True)
class LabelModel:
    prevalence: float
    """Fraction of rows with label 1."""

    rates: np.ndarray
    """Vote rates indexed by label and LF: the false positive rate for label 0, and the recall for label 1."""

    parents: np.ndarray
    """Each LF's parent in the dependency forest, or `NO_PARENT`."""

    conditional_rates: np.ndarray
    """`rates` conditioned on whether the parent abstains or votes; indexed by label, parent vote and LF."""

    correlations: np.ndarray
    """Pairwise within-class correlations between LFs."""

    @property
    def accuracies(self) -> np.ndarray:
        """Accuracy of each LF, treating a vote as 1 and an abstention as 0."""
        return self.prevalence * self.rates[1] + (1 - self.prevalence) * (
            1 - self.rates[0]
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of a boolean vote matrix."""
        parent_votes = (votes[:, self.parents] & (self.parents != NO_PARENT)).astype(
            np.int8
        )
        rates = self.conditional_rates[:, parent_votes, np.arange(votes.shape[1])]
        log_likelihood_0, log_likelihood_1 = np.log(
            np.where(votes, rates, 1 - rates)
        ).sum(axis=2)
        return sigmoid(
            log_likelihood_1
            - log_likelihood_0
            + math.log(self.prevalence / (1 - self.prevalence))
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> LabelModel:
    """Fit the model to distinct rows of `votes`, weighted by `counts`. `labels` are 0, 1, or NaN if unknown.

    Known labels stay fixed throughout. If they include both classes, EM is initialized from the labeled rows alone.
    Otherwise a row's initial probability of label 1 increases with its number of votes.
    """
    is_labeled = ~np.isnan(labels)
    if 0 in labels and 1 in labels:
        posterior = _m_step(
            votes[is_labeled], counts[is_labeled], labels[is_labeled]
        ).posterior(votes)
    else:
        posterior = sigmoid(2.0 * votes.sum(axis=1) - 3)
    for _ in range(STEPS):
        model = _m_step(votes, counts, np.where(is_labeled, labels, posterior))
        prev_posterior = posterior
        posterior = model.posterior(votes)
        if np.abs(posterior - prev_posterior).max(initial=0) < TOLERANCE:
            break
    return model


def _m_step(votes: np.ndarray, counts: np.ndarray, posterior: np.ndarray) -> LabelModel:
    """Estimate the model parameters given each row's posterior probability of label 1."""
    weights = np.stack([1 - posterior, posterior]) * counts
    class_counts = weights.sum(axis=1)
    lf_indices = np.arange(votes.shape[1])
    rates = (weights @ votes + PRIOR_RATES[:, None]) / (class_counts[:, None] + 1)

    # The pairwise arrays are indexed by label, vote of LF i, vote of LF j, i and j.
    outcomes = np.stack([~votes, votes]).astype(float)
    marginals = np.stack([1 - rates, rates], axis=1)
    independent = np.einsum("yai,ybj->yabij", marginals, marginals)
    pair_counts = np.einsum(
        "yn,ani,bnj->yabij", weights, outcomes, outcomes, optimize=True
    )
    joint = (pair_counts + independent) / (class_counts + 1).reshape(2, 1, 1, 1, 1)

    # Each dependency adds two parameters, so its Bayesian information criterion (BIC) penalty is log(row count).
    gains = (pair_counts * np.log(joint / independent)).sum(axis=(0, 1, 2)) - math.log(
        class_counts.sum() + 1
    )
    parents = _max_spanning_forest(gains)
    rates_given_parent = joint[:, :, 1, parents, lf_indices] / marginals[:, :, parents]
    class_priors = (class_counts + 0.5) / (class_counts.sum() + 1)
    std_devs = np.sqrt(class_priors @ (rates * (1 - rates)))
    return LabelModel(
        prevalence=float(class_priors[1]),
        rates=rates,
        parents=parents,
        conditional_rates=np.where(
            parents == NO_PARENT, rates[:, None], rates_given_parent
        ).clip(1e-12, 1 - 1e-12),
        correlations=np.tensordot(class_priors, (joint - independent)[:, 1, 1], 1)
        / np.outer(std_devs, std_devs),
    )


def _max_spanning_forest(gains: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning forest over positive gains, using Prim's algorithm."""
    parents = np.full(len(gains), NO_PARENT)
    best_gains = np.zeros(len(gains))
    unvisited = np.ones(len(gains), bool)
    while unvisited.any():
        node = np.where(unvisited, best_gains, -1).argmax()
        unvisited[node] = False
        improved = unvisited & (gains[node] > best_gains)
        parents[improved], best_gains[improved] = node, gains[node, improved]
    return parents
