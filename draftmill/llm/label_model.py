"""A generative model of noisy votes on a latent binary label (Ratner et al., 2016; Bach et al., 2017).

Given the label, each labeling function (LF) depends on at most one other. Dependencies are the edges of the maximum
conditional mutual information tree (Chow and Liu, 1968) that pass the Bayesian information criterion. This avoids
double-counting correlated LFs. Structure and parameters are fitted jointly by expectation maximisation (EM).

The input is the distinct vote patterns and the number of texts with each, aggregated over the corpus by Spark.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from draftmill.llm.arrays import sigmoid

_PSEUDO_COUNT = 0.05
_TOLERANCE = 1e-8


@dataclass(frozen=True)
class LabelModel:
    """`joint[y, a, b, i, j]` is the joint probability of label `y`, vote `a` from LF `i` and vote `b` from LF `j`.

    LF `i` depends on LF `parents[i]`. An independent LF is its own parent.
    """

    joint: np.ndarray
    parents: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        polarities: np.ndarray,
    ) -> LabelModel:
        """Fit the model to vote patterns. `labels` is NaN for unlabeled patterns; known labels are held fixed.

        `polarities` is True for LFs that vote for label 1 and False for those that vote for label 0. EM is
        initialised from the resulting majority vote, which aligns the latent classes with the labels.
        """
        majority_probs = np.where(
            np.isnan(labels),
            sigmoid(votes @ np.where(polarities, 2.0, -2.0) - 3),
            labels,
        )
        # Dependencies can absorb the label signal, while an independent model can mistake correlated LFs for it.
        # Run EM from both the majority vote and the independent fit, and keep the higher-scoring model.
        *_, independent_probs = cls._climb(
            votes, counts, labels, majority_probs, np.inf
        )
        runs = [
            cls._climb(votes, counts, labels, init, np.log1p(counts.sum()))
            for init in (majority_probs, independent_probs)
        ]
        return max(runs, key=lambda run: run[0])[1]

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of votes."""
        log_p0, log_p1 = self._log_joint(votes)
        return sigmoid(log_p1 - log_p0)

    def accuracies(self, polarities: np.ndarray) -> np.ndarray:
        """Return each LF's estimated accuracy when it does not abstain."""
        vote_probs = np.diagonal(self.joint[:, 1, 1], axis1=1, axis2=2)
        return np.where(polarities, vote_probs[1], vote_probs[0]) / vote_probs.sum(
            axis=0
        )

    def correlations(self) -> np.ndarray:
        """Return the pairwise correlations between LFs after conditioning on the label."""
        priors = self.joint.sum(axis=(1, 2))
        pair_probs = self.joint[:, 1, 1]
        vote_probs = self.joint[:, 1].sum(axis=1)
        covariance = (
            pair_probs - vote_probs * vote_probs.transpose(0, 2, 1) / priors
        ).sum(axis=0)
        stddev = np.sqrt(np.diag((vote_probs - vote_probs**2 / priors).sum(axis=0)))
        return covariance / np.outer(stddev, stddev)

    @classmethod
    def _climb(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        posteriors: np.ndarray,
        penalty: float,
    ) -> tuple[float, LabelModel, np.ndarray]:
        """Run EM until the log-likelihood, minus `penalty` per dependency, stops improving."""
        is_unlabeled = np.isnan(labels)
        best_score = -np.inf
        while True:
            model = cls._from_beliefs(votes, counts, posteriors, penalty)
            log_p0, log_p1 = model._log_joint(votes)
            posteriors = np.where(is_unlabeled, sigmoid(log_p1 - log_p0), labels)
            score = counts @ np.where(
                is_unlabeled,
                np.logaddexp(log_p0, log_p1),
                log_p0 + posteriors * (log_p1 - log_p0),
            )
            score -= sum(
                penalty for lf, parent in enumerate(model.parents) if parent != lf
            )
            if score <= best_score + _TOLERANCE * counts.sum():
                return score, model, posteriors
            best_score = score

    @classmethod
    def _from_beliefs(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        posteriors: np.ndarray,
        penalty: float,
    ) -> LabelModel:
        states = (~votes, votes)
        expected_counts = (counts * (1 - posteriors), counts * posteriors)
        joint = np.array(
            [
                [[(a.T * weights) @ b for b in states] for a in states]
                for weights in expected_counts
            ]
        )
        joint = (joint + _PSEUDO_COUNT) / (counts.sum() + 8 * _PSEUDO_COUNT)
        marginal_a, marginal_b, priors = (
            joint.sum(axis=axes, keepdims=True) for axes in (2, 1, (1, 2))
        )
        mutual_info = (joint * np.log(joint * priors / (marginal_a * marginal_b))).sum(
            axis=(0, 1, 2)
        )
        lf_indices = np.arange(len(mutual_info))
        parents = _maximum_spanning_tree(mutual_info)
        return cls(
            joint,
            np.where(
                mutual_info[lf_indices, parents] * counts.sum() > penalty,
                parents,
                lf_indices,
            ),
        )

    def _log_joint(self, votes: np.ndarray) -> np.ndarray:
        """Return the joint log-probability of each label and each row of votes."""
        log_probs = np.log(self.joint[..., 0, 0].sum(axis=(1, 2)))[:, None] + np.zeros(
            len(votes)
        )
        for lf, parent in enumerate(self.parents):
            table = self.joint[..., lf, parent]
            if lf == parent:
                table = table.sum(axis=2, keepdims=True).repeat(2, axis=2)
            log_conditional = np.log(table / table.sum(axis=1, keepdims=True))
            log_probs += log_conditional[
                :, votes[:, lf].astype(int), votes[:, parent].astype(int)
            ]
        return log_probs


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in a maximum spanning tree rooted at node 0, using Prim's algorithm."""
    parents = np.zeros(len(weights), int)
    visited = np.arange(len(weights)) == 0
    while not visited.all():
        cut_weights = np.where(np.outer(visited, ~visited), weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], visited[child] = parent, True
    return parents
