"""Isolation forest anomaly detection (Liu, Ting and Zhou, 2008): rows isolated by few random splits are anomalous.

The trees are fitted on normal rows with features between 0 and 1. Split thresholds are sampled from the node's
bounds rather than the observed range, so a feature that is constant in training can still isolate an outlier.
"""

from dataclasses import dataclass

import numpy as np

NUM_TREES = 100
ROWS_PER_TREE = 256
MAX_DEPTH = 12


@dataclass(frozen=True)
class IsolationForest:
    """An isolation forest with the nodes of all trees stored in flat arrays.

    A row moves to child `left`, or to `left + 1` if its feature value exceeds `split`. A leaf points to itself and
    has a `path_length`. `usual_length` is the expected path length for a tree's sample size and normalizes scores.
    """

    roots: np.ndarray
    feature: np.ndarray
    split: np.ndarray
    left: np.ndarray
    path_length: np.ndarray
    usual_length: float

    @classmethod
    def grow(
        cls, rows: np.ndarray, seed: int, num_trees: int = NUM_TREES
    ) -> "IsolationForest":
        """Fit each tree on an independent random sample of at most ROWS_PER_TREE rows."""
        rng = np.random.default_rng(seed)
        sample_size = min(len(rows), ROWS_PER_TREE)
        nodes: list[tuple | None] = [None] * num_trees

        def build_node(
            node: int,
            samples: np.ndarray,
            lower: np.ndarray,
            upper: np.ndarray,
            depth: int,
        ) -> None:
            if len(samples) <= 1 or depth == MAX_DEPTH:
                nodes[node] = (
                    0,
                    np.inf,
                    node,
                    depth + _average_path_length(len(samples)),
                )
                return
            feature = rng.integers(len(lower))
            left = len(nodes)
            threshold = rng.uniform(lower[feature], upper[feature])
            nodes[node] = (feature, threshold, left, 0.0)
            nodes.extend([None, None])
            is_above = samples[:, feature] > threshold
            is_split_feature = np.arange(len(lower)) == feature
            build_node(
                left,
                samples[~is_above],
                lower,
                np.where(is_split_feature, threshold, upper),
                depth + 1,
            )
            build_node(
                left + 1,
                samples[is_above],
                np.where(is_split_feature, threshold, lower),
                upper,
                depth + 1,
            )

        for root in range(num_trees):
            samples = rows[rng.choice(len(rows), sample_size, replace=False)]
            build_node(
                root, samples, np.zeros(rows.shape[1]), np.ones(rows.shape[1]), 0
            )
        return cls(
            np.arange(num_trees),
            *map(np.array, zip(*nodes)),
            max(_average_path_length(sample_size), 1.0)
        )

    def anomaly_scores(self, rows: np.ndarray) -> np.ndarray:
        """Score each row as 2 ^ -(mean path length / expected path length). Scores near 1 indicate anomalies."""
        values = rows.ravel()
        row_starts = np.arange(len(rows)) * rows.shape[1]
        total_path_length = np.zeros(len(rows))
        for root in self.roots:
            node = np.full(len(rows), root)
            for _ in range(MAX_DEPTH):
                node = self.left[node] + (
                    values[row_starts + self.feature[node]] > self.split[node]
                )
            total_path_length += self.path_length[node]
        return 2.0 ** (-total_path_length / len(self.roots) / self.usual_length)


def _average_path_length(n_rows: int) -> float:
    """Return the expected number of random splits needed to isolate one of `n_rows` rows."""
    return (
        2 * (np.log(n_rows - 1) + np.euler_gamma - (n_rows - 1) / n_rows)
        if n_rows > 2
        else float(n_rows == 2)
    )
