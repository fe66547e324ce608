"""A skip-chain conditional random field (CRF) that uses loopy belief propagation for inference and training.

In addition to the linear chain between adjacent tokens, skip edges link distant tokens that should share a
label. These edges create cycles, so marginals are approximated by parallel message passing over all edges for
a fixed number of rounds. See Sutton and McCallum, "Collective segmentation and labeling of distant entities in
information extraction" (2004).
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

PROPAGATION_ROUNDS = 6

# Smaller probabilities would not change any label and would soon underflow float32.
_MIN_LOG_ODDS = -30


class Graph(NamedTuple):
    """A token sequence. ``fixed`` tokens are clamped to label 0, which makes the segments between them independent."""

    # Feature id of each token, one row per feature template.
    features: np.ndarray
    fixed: np.ndarray
    # Endpoints of the skip edges, with shape (2, n_edges).
    skips: np.ndarray


class Weights(NamedTuple):
    """Log potentials for (feature, label) pairs, adjacent label pairs and skip-edge label pairs."""

    features: np.ndarray
    chain: np.ndarray
    skip: np.ndarray


class _Beliefs(NamedTuple):
    """Label marginals for each token, and beliefs at each edge's endpoints excluding that edge's own message."""

    tokens: np.ndarray
    chain_ends: Sequence[np.ndarray]
    skip_ends: Sequence[np.ndarray]


def compute_marginals(
    graph: Graph, weights: Weights, rounds: int = PROPAGATION_ROUNDS
) -> np.ndarray:
    """Return the marginal probability of each label (rows) for each token (columns)."""
    return _propagate_beliefs(graph, weights, rounds).tokens


def fit(
    batches: Sequence[tuple[Graph, np.ndarray]],
    n_features: int,
    n_labels: int,
    epochs: int = 6,
    learning_rate: float = 1.0,
) -> Weights:
    """Maximise the likelihood of the labels with AdaGrad, using loopy marginals in place of exact ones.

    Returns the weights averaged over the last epoch. Skip edges can only penalise disagreement, so
    frequent mentions are not treated as evidence for a label.
    """
    # Train only the features that occur in the data.
    observed = np.unique(
        np.concatenate([np.unique(graph.features) for graph, _ in batches])
    )
    batches = [
        (graph._replace(features=np.searchsorted(observed, graph.features)), labels)
        for graph, labels in batches
    ]
    shapes = [(len(observed), n_labels), (n_labels, n_labels), (n_labels, n_labels)]
    weights, avg_weights = (
        Weights(*(np.zeros(shape, np.float32) for shape in shapes)) for _ in range(2)
    )
    for epoch in range(epochs):
        # Reset the accumulators after the first epoch: its gradients mostly reflect that label 0 is common,
        # and would damp all later updates.
        if epoch < 2:
            grad_sq_sums = [np.ones(shape, np.float32) for shape in shapes]
        for graph, labels in batches:
            for param, grad_sq_sum, grad in zip(
                weights, grad_sq_sums, _compute_gradient(graph, labels, weights)
            ):
                grad_sq_sum += grad**2
                param += learning_rate * grad / np.sqrt(grad_sq_sum)
            weights.skip[:] = np.minimum(weights.skip, 0) * (1 - np.eye(n_labels))
            for avg_param, param in (
                zip(avg_weights, weights) if epoch == epochs - 1 else ()
            ):
                avg_param += param / len(batches)
    feature_weights = np.zeros((n_features, n_labels), np.float32)
    feature_weights[observed] = avg_weights.features
    return avg_weights._replace(features=feature_weights)


def _propagate_beliefs(graph: Graph, weights: Weights, rounds: int) -> _Beliefs:
    scores = sum(
        weights.features.take(feature_ids, axis=0) for feature_ids in graph.features
    ).T.copy()
    scores[1:, graph.fixed] = -np.inf
    chain = np.exp(weights.chain)
    skip = np.exp(weights.skip)
    skip_nodes, endpoints = np.unique(graph.skips, return_inverse=True)
    senders = endpoints.ravel()
    receivers = endpoints[::-1].ravel()
    n_edges = graph.skips.shape[1]

    # The local evidence a token passes along the chain combines its features with its incoming skip-edge messages.
    evidence = _softmax(scores)
    node_scores = scores.take(skip_nodes, axis=1)
    unary_scores = node_scores
    forward = np.ones_like(evidence)
    backward = np.ones_like(evidence)
    messages = np.zeros((len(skip), 2 * n_edges), evidence.dtype)
    for _ in range(rounds):
        forward[:, 1:] = _normalise(chain.T @ (evidence * forward))[:, :-1]
        backward[:, :-1] = _normalise(chain @ (evidence * backward))[:, 1:]
        log_beliefs = node_scores + np.log(
            forward.take(skip_nodes, axis=1) * backward.take(skip_nodes, axis=1)
        )
        outgoing = _softmax(
            log_beliefs.take(senders, axis=1) - np.roll(messages, n_edges, axis=1)
        )
        messages = np.log(skip @ outgoing)
        node_scores = unary_scores + np.array(
            [np.bincount(receivers, row, len(skip_nodes)) for row in messages],
            evidence.dtype,
        )
        evidence[:, skip_nodes] = _softmax(node_scores)
    chain_ends = (evidence * forward)[:, :-1], (evidence * backward)[:, 1:]
    return _Beliefs(
        _normalise(evidence * forward * backward),
        chain_ends,
        np.hsplit(outgoing, [n_edges]),
    )


def _compute_gradient(graph: Graph, labels: np.ndarray, weights: Weights) -> Weights:
    """Return the log-likelihood gradient: observed minus expected counts for each potential."""
    beliefs = _propagate_beliefs(graph, weights, PROPAGATION_ROUNDS)
    one_hot = np.eye(len(weights.chain), dtype=np.float32).take(labels, axis=1)
    errors = np.tile(one_hot - beliefs.tokens, len(graph.features))
    feature_grad = np.array(
        [
            np.bincount(graph.features.ravel(), row, len(weights.features))
            for row in errors
        ]
    ).T
    chain_grad = one_hot[:, :-1] @ one_hot[:, 1:].T - _expected_pair_counts(
        weights.chain, *beliefs.chain_ends
    )
    skip_grad = one_hot[:, graph.skips[0]] @ one_hot[
        :, graph.skips[1]
    ].T - _expected_pair_counts(weights.skip, *beliefs.skip_ends)
    return Weights(feature_grad, chain_grad, skip_grad + skip_grad.T)


def _expected_pair_counts(
    log_potential: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    potential = np.exp(log_potential)
    return potential * ((left / ((potential.T @ left) * right).sum(axis=0)) @ right.T)


def _softmax(scores: np.ndarray) -> np.ndarray:
    return _normalise(np.exp(np.maximum(scores - scores.max(axis=0), _MIN_LOG_ODDS)))


def _normalise(values: np.ndarray) -> np.ndarray:
    values /= values.sum(axis=0)
    return values
