"""A skip-chain conditional random field (Sutton and McCallum, 2004) over a batch of documents.

In addition to the edges between adjacent tokens, skip edges connect similar distant tokens, so an
unambiguous mention propagates its label to the others. The graph has cycles, so marginals are
estimated by loopy belief propagation with synchronous message updates across the batch. Updates
below the tolerance are skipped, so each document converges independently of the rest of its batch.
"""

from dataclasses import dataclass

import numpy as np

NUM_HASH_BUCKETS = 2**16
CHAIN, SKIP = 0, 1

_MAX_ITERATIONS = 12
_DAMPING = 0.3
_TOLERANCE = 1e-3
# Prior log-odds that tokens connected by a skip edge have the same label.
_AGREEMENT_WEIGHT = 4.0


@dataclass(frozen=True)
class TokenGraph:
    """Hashed token features and, for each edge type, the pairs of connected tokens.

    Each token has at most one outgoing and one incoming edge of each type.
    """

    features: np.ndarray
    edges: tuple[tuple[np.ndarray, np.ndarray], ...]


@dataclass(frozen=True)
class SkipChainCRF:
    """Unary log-potentials by feature and label, and pairwise ones by edge type and label pair."""

    weights: np.ndarray
    pairwise: np.ndarray

    def marginals(self, graph: TokenGraph) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return per-token label probabilities and expected label-pair counts per edge type."""
        unary = sum(self.weights[column] for column in graph.features.T)
        unary = _normalize_rows(
            np.exp(unary - unary.max(axis=1, keepdims=True)) + 1e-30
        )
        # Messages pass in both directions, so each edge type has two (sources, targets, potentials).
        directed_edges = [
            direction
            for (first, second), potentials in zip(
                graph.edges, np.exp(self.pairwise), strict=True
            )
            for direction in (
                (first, second, potentials),
                (second, first, potentials.T),
            )
        ]
        messages = [
            np.ones((len(sources), unary.shape[1])) for sources, _, _ in directed_edges
        ]
        beliefs = unary
        for iteration in range(_MAX_ITERATIONS):
            new_messages = [
                _normalize_rows(beliefs[sources] / messages[i ^ 1] @ potentials)
                for i, (sources, _, potentials) in enumerate(directed_edges)
            ]
            step_size = 1 - _DAMPING * bool(iteration)
            converged = True
            for old, new in zip(messages, new_messages, strict=True):
                delta = new - old
                needs_update = np.abs(delta) @ np.ones(delta.shape[1]) >= _TOLERANCE
                old += (step_size * needs_update)[:, None] * delta
                converged &= not needs_update.any()
            if converged:
                break
            beliefs = unary.copy()
            for (_, targets, _), message in zip(directed_edges, messages, strict=True):
                beliefs[targets] *= message
            beliefs = _normalize_rows(beliefs)

        expected_counts = []
        for i in range(0, len(directed_edges), 2):
            first, second, potentials = directed_edges[i]
            left = beliefs[first] / messages[i + 1]
            right = beliefs[second] / messages[i]
            normalizers = (left @ potentials * right).sum(axis=1, keepdims=True)
            expected_counts.append((left / normalizers).T @ right * potentials)
        return beliefs, expected_counts


def _normalize_rows(probs: np.ndarray) -> np.ndarray:
    return probs / (probs @ np.ones(probs.shape[1]))[:, None]


def fit(
    graph: TokenGraph,
    labels: np.ndarray,
    n_labels: int,
    n_iterations: int = 40,
    l2_penalty: float = 0.3,
) -> SkipChainCRF:
    """Fit a CRF by maximizing the L2-regularized likelihood, approximated with loopy marginals.

    Uses resilient propagation (Rprop): updates follow the gradient's sign, and step sizes grow while
    the sign is unchanged. This suits features with very different frequencies. With no training
    tokens, all labels remain equally likely.
    """
    n_weights = NUM_HASH_BUCKETS * n_labels
    prior = np.zeros((len(graph.edges), n_labels, n_labels))
    prior[SKIP] = _AGREEMENT_WEIGHT * np.eye(n_labels)
    prior = np.append(np.zeros(n_weights), prior)
    one_hot = np.eye(n_labels)[labels]
    observed_counts = [
        one_hot[first].T @ one_hot[second] for first, second in graph.edges
    ]

    def build_model(params: np.ndarray) -> SkipChainCRF:
        weights, pairwise = np.split(params, [n_weights])
        return SkipChainCRF(
            weights.reshape(-1, n_labels), pairwise.reshape(-1, n_labels, n_labels)
        )

    params, step_sizes, last_sign = (
        prior.copy(),
        np.full(len(prior), 0.1),
        np.zeros(len(prior)),
    )
    feature_ids = graph.features.ravel()
    for _ in range(n_iterations if len(labels) else 0):
        beliefs, expected_counts = build_model(params).marginals(graph)
        errors = (
            np.repeat(error, graph.features.shape[1]) for error in (one_hot - beliefs).T
        )
        unary_gradient = np.stack(
            [np.bincount(feature_ids, error, NUM_HASH_BUCKETS) for error in errors],
            axis=1,
        )
        gradient = np.append(
            unary_gradient, np.subtract(observed_counts, expected_counts)
        )
        gradient -= l2_penalty * (params - prior)
        sign_flipped = gradient * last_sign < 0
        step_sizes = np.minimum(
            np.where(sign_flipped, 0.5, 1 + 0.2 * (gradient * last_sign > 0))
            * step_sizes,
            1.0,
        )
        last_sign = np.where(sign_flipped, 0, np.sign(gradient))
        params = params + step_sizes * last_sign
    return build_model(params)
