"""Gradient-boosted trees for binary classification, trained with aggregations and scored in SQL.

Features are first binned by rounding up to one of a few quantiles, and identical rows are then
collapsed into counts. Each tree level takes one aggregation, which sums the logistic loss gradients
by node, feature and bin. Only these histograms are collected to the driver, and their size is
independent of the row count.
"""

import json
import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapgraph.functions.text import quote_name
from snapgraph.sources.scratch import materialize, release

# One (bin value, gradient sum, Hessian sum) entry per bin of a feature within a node.
Histogram = list[tuple[float, float, float]]

# Round so that order-dependent floating-point error in the sums does not affect the model.
_DECIMALS = 6


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters. A split's gain must exceed ``min_gain``; training stops when none does."""

    max_trees: int = 20
    max_depth: int = 3
    learning_rate: float = 0.5
    n_quantiles: int = 32
    l2: float = 1.0
    min_gain: float = 1.0


@dataclass
class Tree:
    """Decision tree rooted at node 1. Values at or below node ``n``'s threshold go to child ``2n``."""

    splits: dict[int, tuple[str, float]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=dict)

    def sql(self, leaf_values: Mapping[int, float] | None = None, node: int = 1) -> str:
        """Return a SQL expression for a row's leaf ID, or for its value in ``leaf_values`` if given."""
        if node not in self.splits:
            return str(node) if leaf_values is None else f"{leaf_values[node]!r}D"
        feature, threshold = self.splits[node]
        left_sql = self.sql(leaf_values, 2 * node)
        right_sql = self.sql(leaf_values, 2 * node + 1)
        return f"if({quote_name(feature)} <= {threshold!r}D, {left_sql}, {right_sql})"


@dataclass
class Ensemble:
    """Tree ensemble whose leaf values plus ``bias`` sum to the log odds of the positive class."""

    bias: float
    trees: list[Tree] = field(default_factory=list)

    def probability(self) -> Column:
        """Return the positive-class probability, computed from columns named after the features."""
        log_odds = " + ".join(
            [f"{self.bias!r}D", *(tree.sql(tree.values) for tree in self.trees)]
        )
        return F.expr(f"1 / (1 + exp(-({log_odds})))")

    def to_json(self) -> str:
        """Serialize the ensemble to JSON that :meth:`from_json` restores without loss of precision."""
        trees = [
            [list(tree.splits.items()), list(tree.values.items())]
            for tree in self.trees
        ]
        return json.dumps([self.bias, trees])

    @classmethod
    def from_json(cls, text: str) -> "Ensemble":
        """Deserialize an ensemble written by :meth:`to_json`."""
        bias, serialized_trees = json.loads(text)
        trees = [
            Tree({node: tuple(split) for node, split in splits}, dict(values))
            for splits, values in serialized_trees
        ]
        return cls(bias, trees)


def fit(
    df: DataFrame, features: Sequence[str], label: str, params: BoostingParams
) -> Ensemble:
    """Train an ensemble to predict a boolean ``label`` from finite ``features``. Scans ``df`` twice.

    Ties in gain are broken by feature order, then by the lower threshold. Empty input produces a
    model that predicts 0.5.
    """
    binned_df = materialize(
        df.groupBy(*_quantize_features(df, features, params.n_quantiles)).agg(
            F.count("*").alias("_rows"), F.count_if(label).alias("_positive")
        )
    )
    n_rows, n_positive = (
        n or 0 for n in binned_df.agg(F.sum("_rows"), F.sum("_positive")).first()
    )
    ensemble = Ensemble(math.log((n_positive + 1) / (n_rows - n_positive + 1)))
    while len(ensemble.trees) < params.max_trees:
        tree = _grow_tree(
            binned_df.withColumn("_p", ensemble.probability()), features, params
        )
        if not tree.splits:
            break
        ensemble.trees.append(tree)
    release(binned_df)
    return ensemble


def _quantize_features(
    df: DataFrame, features: Sequence[str], n_quantiles: int
) -> list[Column]:
    """Return one column per feature that rounds its value up to the nearest quantile."""
    probabilities = F.lit([step / n_quantiles for step in range(n_quantiles + 1)])
    quantiles = df.agg(
        *(F.percentile(quote_name(name), probabilities) for name in features)
    ).first()
    columns = []
    for name, edges in zip(features, quantiles, strict=True):
        edges = sorted(set(edges or [0.0]))
        cases = " ".join(
            f"WHEN {quote_name(name)} <= {edge!r}D THEN {edge!r}D" for edge in edges
        )
        columns.append(F.expr(f"CASE {cases} END").alias(name))
    return columns


def _grow_tree(
    scored_df: DataFrame, features: Sequence[str], params: BoostingParams
) -> Tree:
    tree, frontier = Tree(), [1]
    for _ in range(params.max_depth):
        histograms = _build_histograms(scored_df, features, tree, frontier)
        frontier = []
        for node, feature_histograms in sorted(histograms.items()):
            candidates = [
                (gain, name, threshold, steps)
                for name in features
                for gain, threshold, steps in _evaluate_splits(
                    feature_histograms[name], params.l2
                )
            ]
            gain, name, threshold, steps = max(
                candidates, key=lambda split: split[0], default=(0,) * 4
            )
            if gain > params.min_gain:
                tree.splits[node] = name, threshold
                for child, step in enumerate(steps, 2 * node):
                    tree.values[child] = round(params.learning_rate * step, _DECIMALS)
                    frontier.append(child)
        if not frontier:
            break
    return tree


def _build_histograms(
    scored_df: DataFrame, features: Sequence[str], tree: Tree, nodes: Sequence[int]
) -> dict[int, dict[str, Histogram]]:
    gradients_df = scored_df.selectExpr(
        f"{tree.sql()} AS node",
        "_rows * _p - _positive AS gradient",
        "_rows * _p * (1 - _p) AS curvature",
        f"array({', '.join(map(quote_name, features))}) AS features",
    ).filter(F.col("node").isin(*nodes))
    grouped = gradients_df.select("*", F.posexplode("features")).groupBy(
        "node", "pos", "col"
    )
    histograms = defaultdict(lambda: defaultdict(list))
    for node, feature_index, *bin_stats in sorted(
        grouped.sum("gradient", "curvature").collect()
    ):
        histograms[node][features[feature_index]].append(tuple(bin_stats))
    return histograms


def _evaluate_splits(
    histogram: Histogram, l2: float
) -> list[tuple[float, float, list[float]]]:
    """Return the gain, threshold and left and right Newton steps of each candidate split."""
    values, gradients, hessians = zip(*histogram, strict=True)
    total_grad = sum(gradients)
    total_hess = sum(hessians)
    candidates = []
    for threshold, left_grad, left_hess in zip(
        values[:-1], accumulate(gradients), accumulate(hessians)
    ):
        children = [
            (left_grad, left_hess + l2),
            (total_grad - left_grad, total_hess - left_hess + l2),
        ]
        gain = (
            sum(g * g / h for g, h in children) - total_grad**2 / (total_hess + l2)
        ) / 2
        candidates.append(
            (round(gain, _DECIMALS), threshold, [-g / h for g, h in children])
        )
    return candidates
