"""A tree-structured conditional random field (CRF), vectorized over a whole forest.

Node states are scored from node features, and parent-child state pairs from a shared transition
matrix. On a tree, sum-product message passing gives exact marginals with one upward and one
downward pass; all nodes at the same depth are processed together.
"""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_LBFGS_HISTORY_SIZE = 10


class Forest:
    """Trees stored as parent indices, with -1 for roots. Parents must precede their children."""

    def __init__(self, parents: np.ndarray):
        depths = []
        for parent in parents.tolist():
            depths.append(depths[parent] + 1 if parent >= 0 else 0)
        by_depth = np.argsort(depths, kind="stable")
        self.parents = parents
        self.roots, *self.levels = np.split(
            by_depth, np.cumsum(np.bincount(depths))[:-1]
        )

    def sum_below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and all its descendants."""
        totals = values.copy()
        for level in reversed(self.levels):
            np.add.at(totals, self.parents[level], totals[level])
        return totals

    def sum_above(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and all its ancestors."""
        totals = values.copy()
        for level in self.levels:
            totals[level] += totals[self.parents[level]]
        return totals

    def nearest(self, marked: np.ndarray) -> np.ndarray:
        """Return each node's nearest marked ancestor (including itself), or its root if none."""
        ancestors = np.arange(len(marked))
        for level in self.levels:
            ancestors[level] = np.where(
                marked[level], level, ancestors[self.parents[level]]
            )
        return ancestors


class Marginals(NamedTuple):
    """Each node's state probabilities, the expected count of each state pair, and log Z."""

    marginals: np.ndarray
    pair_counts: np.ndarray
    log_partition: float


class TreeCRFModel(NamedTuple):
    """Log potentials: ``weights[feature, state]`` and ``transitions[parent_state, child_state]``."""

    weights: np.ndarray
    transitions: np.ndarray

    def infer(self, forest: Forest, features: np.ndarray) -> Marginals:
        """Run sum-product inference. ``features`` has one row of feature indices per node."""
        potentials = np.exp(self.transitions)
        log_inside = sum(self.weights.take(column, axis=0) for column in features.T)
        inside_probs = np.empty_like(log_inside)
        upward = np.empty_like(log_inside)
        for level in reversed(forest.levels):
            inside_probs[level], log_norm = _softmax_with_log_norm(log_inside[level])
            upward[level] = inside_probs[level] @ potentials.T
            np.add.at(
                log_inside, forest.parents[level], np.log(upward[level]) + log_norm
            )

        marginals = np.empty_like(log_inside)
        pair_counts = np.zeros_like(potentials)
        marginals[forest.roots], log_partitions = _softmax_with_log_norm(
            log_inside[forest.roots]
        )
        for level in forest.levels:
            downward = marginals[forest.parents[level]] / upward[level]
            marginals[level] = inside_probs[level] * (downward @ potentials)
            pair_counts += potentials * (downward.T @ inside_probs[level])
        return Marginals(marginals, pair_counts, float(log_partitions.sum()))


def train(
    forest: Forest,
    features: np.ndarray,
    states: np.ndarray,
    weights_shape: tuple[int, int],
    *,
    penalty: float = 0.5,
    iterations: int = 80,
) -> TreeCRFModel:
    """Fit a model by maximizing the L2-regularized log-likelihood of the observed ``states``."""
    n_features, n_states = weights_shape
    one_hot = np.eye(n_states)[states]
    children = np.flatnonzero(forest.parents >= 0)

    def count_features(marginals: np.ndarray, pair_counts: np.ndarray) -> np.ndarray:
        by_state = [
            sum(np.bincount(column, state_probs, n_features) for column in features.T)
            for state_probs in marginals.T.copy()
        ]
        return np.vstack([np.transpose(by_state), pair_counts]).ravel()

    def to_model(params: np.ndarray) -> TreeCRFModel:
        return TreeCRFModel(*np.split(params.reshape(-1, n_states), [n_features]))

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        marginals, pair_counts, log_partition = to_model(params).infer(forest, features)
        loss = log_partition - params @ observed_counts + penalty / 2 * params @ params
        return (
            loss,
            count_features(marginals, pair_counts) - observed_counts + penalty * params,
        )

    features = np.asfortranarray(features)
    observed_counts = count_features(
        one_hot, one_hot[forest.parents[children]].T @ one_hot[children]
    )
    # Precondition by frequency, or updates for common features would dominate those for rare ones.
    preconditioner = 1 / np.sqrt(
        1 + np.repeat(observed_counts.reshape(-1, n_states).sum(axis=1), n_states)
    )
    return to_model(_minimize_lbfgs(loss_and_gradient, preconditioner, iterations))


def _softmax_with_log_norm(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    max_scores = scores.max(axis=1, keepdims=True)
    exp_scores = np.exp(scores - max_scores)
    total = exp_scores.sum(axis=1, keepdims=True)
    return exp_scores / total, max_scores + np.log(total)


def _minimize_lbfgs(
    objective: Callable, preconditioner: np.ndarray, iterations: int
) -> np.ndarray:
    """Run L-BFGS from zero on a strictly convex ``objective`` that returns (loss, gradient)."""
    params = np.zeros_like(preconditioner)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = objective(params)
    gamma = 1 / np.abs(preconditioner * gradient).max(initial=1)
    for _ in range(iterations):
        direction, alphas = -gradient, []
        for step, grad_delta in reversed(history):
            alphas.append(step @ direction / (step @ grad_delta))
            direction = direction - alphas[-1] * grad_delta
        direction = gamma * preconditioner * direction
        for step, grad_delta in history:
            direction = (
                direction
                + (alphas.pop() - grad_delta @ direction / (step @ grad_delta)) * step
            )
        if -(gradient @ direction) < 1e-6:
            break
        while (
            not (trial := objective(params + direction))[0]
            <= loss + 1e-4 * gradient @ direction
        ):
            direction = direction / 2
        grad_delta = trial[1] - gradient
        history.append((direction, grad_delta))
        gamma = direction @ grad_delta / (grad_delta @ (preconditioner * grad_delta))
        params, (loss, gradient) = params + direction, trial
    return params
