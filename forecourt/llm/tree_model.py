"""A tree-structured conditional random field (CRF) that labels nodes as content or non-content.

A node's features determine two log-potentials: a unary potential that applies if the node is content,
and a pairwise potential that applies if its parent is content as well. On a tree, sum-product message
passing computes every node's exact marginal in one upward and one downward pass.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np

Tree = tuple[Sequence[int], Sequence[Sequence[str]]]


class Forest:
    """A batch of trees flattened into arrays, so that message passing is vectorized over each depth level.

    Each tree is a pair of per-node parent indices and feature lists. Parents precede their children,
    and a root's parent is -1.
    """

    def __init__(self, trees: Iterable[Tree]):
        parents = []
        depths = []
        feature_set_ids = []
        feature_set_index = {}
        for tree_parents, features in trees:
            offset = len(parents)
            for parent in tree_parents:
                parents.append(offset + parent if parent >= 0 else -1)
                depths.append(depths[offset + parent] + 1 if parent >= 0 else 0)
            feature_set_ids += [
                feature_set_index.setdefault(tuple(names), len(feature_set_index))
                for names in features
            ]
        self.parents = np.array(parents, np.int64)
        self._kinds = np.array(feature_set_ids, np.int64)
        self._levels = np.split(
            np.argsort(depths, kind="stable"), np.bincount(depths).cumsum()[:-1]
        )

        # Most nodes share their features with many others, so score each distinct feature set only once.
        feature_index: dict[str, int] = {}
        self._feature_of = np.array(
            [
                feature_index.setdefault(name, len(feature_index))
                for name in chain(*feature_set_index)
            ],
            np.int64,
        )
        self._kind_of = np.repeat(
            np.arange(len(feature_set_index)), list(map(len, feature_set_index))
        )
        self.features = list(feature_index)

    def marginals(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's probability of being content, and the joint probability that it and its parent are.

        ``weights`` has one row per potential (unary, pairwise) and one column per entry in ``features``.
        """
        belief, edge = (
            np.bincount(self._kind_of, row[self._feature_of])[self._kinds]
            for row in weights
        )
        for level in reversed(self._levels[1:]):
            messages = np.logaddexp(0, belief[level] + edge[level]) - np.logaddexp(
                0, belief[level]
            )
            np.add.at(belief, self.parents[level], messages)

        p_content = _sigmoid(belief)
        p_given_parent = _sigmoid(belief + edge)
        p_joint = np.zeros(len(belief))
        for level in self._levels[1:]:
            p_parent = p_content[self.parents[level]]
            p_joint[level] = p_parent * p_given_parent[level]
            p_content[level] = p_joint[level] + (1 - p_parent) * p_content[level]
        return p_content, p_joint

    def feature_sums(self, values: np.ndarray) -> np.ndarray:
        """For each entry in ``features``, sum ``values`` over the nodes that have that feature."""
        return np.bincount(
            self._feature_of, np.bincount(self._kinds, values)[self._kind_of]
        )


@dataclass(frozen=True)
class TreeModel:
    """The unary and pairwise weights of each feature, stored as plain floats so the model is JSON-serializable."""

    weights: dict[str, list[float]]

    def content_marginals(self, forest: Forest) -> np.ndarray:
        feature_weights = [
            self.weights.get(feature, (0.0, 0.0)) for feature in forest.features
        ]
        return forest.marginals(np.array(feature_weights).T)[0]


def fit(
    forest: Forest, is_content: np.ndarray, l2_penalty: float = 0.2, n_steps: int = 200
) -> TreeModel:
    """Fit the model by maximizing the L2-regularized log-likelihood of the labels with Adam.

    The log-likelihood gradient for a weight is its observed feature count minus its expected count
    under the marginals.
    """
    observed = is_content, is_content & is_content[forest.parents] & (
        forest.parents >= 0
    )
    weights, first_moment, second_moment = np.zeros((3, 2, len(forest.features)))
    for step in range(1, n_steps + 1):
        residuals = [
            actual - expected
            for actual, expected in zip(observed, forest.marginals(weights))
        ]
        gradient = (
            np.array(list(map(forest.feature_sums, residuals))) - l2_penalty * weights
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.95 * second_moment + 0.05 * gradient**2
        learning_rate = 0.15 * (1 - step / (n_steps + 1))
        weights += (
            learning_rate
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-8)
        )
    return TreeModel(dict(zip(forest.features, weights.T.round(6).tolist())))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
