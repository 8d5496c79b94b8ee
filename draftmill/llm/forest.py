"""Random forest (Breiman, 2001) trained with MLlib and scored with a native column expression."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, array, array_repeat, lit, transform, when

from draftmill.functions.literals import typed_literal

_NODE_TYPE = (
    "array<struct<feature: int, threshold: double, low: int, high: int, vote: double>>"
)
_NODE_PATTERN = re.compile(
    r"If \(feature (?P<feature>\d+) <= (?P<threshold>\S+)\)|Predict: (?P<vote>\S+)"
)


@dataclass(frozen=True)
class Forest:
    """Trees flattened into one node list. Leaves point to themselves, so every traversal can take `depth` steps."""

    nodes: list[dict]
    roots: list[int]
    depth: int

    @classmethod
    def fit(cls, train_df: DataFrame, num_trees: int, depth: int, seed: int) -> Forest:
        """Train on a materialized DataFrame with a numeric `features` array and a `label` of 0 or 1.

        If the input is empty, the forest always predicts 1.
        """
        if train_df.isEmpty():
            return cls([_make_leaf(0, 1.0)], [0], 0)
        classifier = RandomForestClassifier(
            numTrees=num_trees,
            maxDepth=depth,
            featureSubsetStrategy="onethird",
            seed=seed,
        )
        model = classifier.fit(
            train_df.select(array_to_vector("features").alias("features"), "label")
        )
        node_matches = _NODE_PATTERN.finditer(model.toDebugString)
        nodes = []
        return cls(
            nodes, [_parse_tree(node_matches, nodes) for _ in range(num_trees)], depth
        )

    def vote_share(self, features: Column) -> Column:
        """Return the fraction of trees that predict 1."""
        nodes = typed_literal(self.nodes, _NODE_TYPE)
        steps = array_repeat(lit(0), self.depth)

        def count_votes(feature_values: Column) -> Column:
            def select_child(node_idx: Column, _: Column) -> Column:
                node = nodes[node_idx]
                return when(
                    feature_values[node.feature] <= node.threshold, node.low
                ).otherwise(node.high)

            return aggregate(
                lit(self.roots),
                lit(0.0),
                lambda acc, root: acc
                + nodes[aggregate(steps, root, select_child)].vote,
            )

        # Bind the features to a lambda argument so they are evaluated once instead of at every step.
        return transform(array(features), count_votes)[0] / len(self.roots)


def _make_leaf(node_idx: int, vote: float) -> dict:
    return {
        "feature": 0,
        "threshold": 0.0,
        "low": node_idx,
        "high": node_idx,
        "vote": vote,
    }


def _parse_tree(node_matches: Iterator[re.Match], nodes: list[dict]) -> int:
    """Parse the next tree from the debug string, append its nodes in pre-order and return its root index."""
    match, node_idx = next(node_matches), len(nodes)
    nodes.append(_make_leaf(node_idx, float(match["vote"] or 0)))
    if match["feature"]:
        left = _parse_tree(node_matches, nodes)
        right = _parse_tree(node_matches, nodes)
        nodes[node_idx].update(
            feature=int(match["feature"]),
            threshold=float(match["threshold"]),
            low=left,
            high=right,
        )
    return node_idx
