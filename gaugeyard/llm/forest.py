"""A random forest trained with Spark ML and evaluated as a native column expression."""

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, array_repeat, lit, when

from gaugeyard.functions.columns import bind
from gaugeyard.llm.expressions import nested_literal

# Matches the split and leaf lines of a model's toDebugString, which lists nodes depth-first.
NODE_LINE = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")
NODES_TYPE = (
    "array<struct<feature int, threshold double, low int, high int, vote double>>"
)


@dataclass(frozen=True)
class Forest:
    """All trees as a flat node list. Leaves point to themselves, so every traversal takes ``depth`` steps."""

    nodes: list[dict]
    roots: list[int]
    depth: int

    def vote(self, features: Column) -> Column:
        """Return the fraction of trees that predict label 1 for a feature array."""
        return bind(
            nested_literal(self.nodes, NODES_TYPE),
            lambda nodes: self._vote(nodes, features),
        )

    def _vote(self, nodes: Column, features: Column) -> Column:
        def select_child(node: Column, _: Column) -> Column:
            is_low = features[node.feature] <= node.threshold
            return nodes[when(is_low, node.low).otherwise(node.high)]

        def add_tree_vote(acc: Column, root: Column) -> Column:
            return (
                acc
                + aggregate(
                    array_repeat(root, self.depth), nodes[root], select_child
                ).vote
            )

        votes = aggregate(
            nested_literal(self.roots, "array<int>"), lit(0.0), add_tree_vote
        )
        return votes / len(self.roots)


def fit_forest(examples: DataFrame, trees: int, depth: int, seed: int) -> Forest:
    """Fit a forest on ``features`` arrays and a 0/1 ``label``. With no examples, it always predicts 1."""
    if not examples.count():
        return Forest([_make_leaf(0, 1.0)], roots=[0], depth=0)
    classifier = RandomForestClassifier(
        numTrees=trees,
        maxDepth=depth,
        featureSubsetStrategy="0.5",
        seed=seed,
        maxMemoryInMB=32,
    )
    model = classifier.fit(examples.withColumn("features", array_to_vector("features")))
    lines = iter(NODE_LINE.findall(model.toDebugString))
    nodes: list[dict] = []
    return Forest(nodes, [_parse_tree(lines, nodes) for _ in range(trees)], depth)


def _parse_tree(lines: Iterator[tuple[str, str, str]], nodes: list[dict]) -> int:
    feature, threshold, prediction = next(lines)
    node_index = len(nodes)
    if prediction:
        nodes.append(_make_leaf(node_index, float(prediction)))
    else:
        nodes.append({"feature": int(feature), "threshold": float(threshold)})
        nodes[node_index] |= {
            branch: _parse_tree(lines, nodes) for branch in ("low", "high")
        }
    return node_index


def _make_leaf(node_index: int, prediction: float) -> dict:
    return {"low": node_index, "high": node_index, "vote": prediction}
