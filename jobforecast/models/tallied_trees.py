"""Train bagged Gini decision trees on row counts aggregated by feature bins and class.

Rows with the same bins and class are indistinguishable to any split, and the sum of n Poisson(1)
bootstrap weights is a single Poisson(n) weight. Spark therefore aggregates the rows once, and each
tree level is one pass over the counts, whose size is bounded by the number of combinations.
"""

import math
import pickle
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, GroupedData, Row
from pyspark.sql import functions as F

from jobforecast.operators.categories import nominal_size
from jobforecast.operators.layout import cached

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TALLY_ROWS_PER_TASK = 250_000

# As in MLlib, bin edges are estimated from a seeded sample; all rows are then binned and counted.
_BORDER_ROWS_PER_BIN = 320
_MIN_BORDER_ROWS = 10_000

# Dense counting is faster than sorting, unless the array needs more than this many slots per key.
_DENSE_SLOTS_PER_KEY = 16

_HISTOGRAM = "tree long, node long, feature long, weights binary"
_SPLIT = """tree long, node long, feature long, gain double, goes_left array<boolean>,
    left array<double>, total array<double>"""

# Routing for one tree level: each node's split feature, and the next-level index by (node, bin).
Route = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class FeatureBins:
    """A feature's bins, defined by inclusive upper edges (``borders``) or one bin per category."""

    feature: str
    size: int
    borders: np.ndarray | None = None
    try_subsets: bool = False

    def apply(self, rows: DataFrame, output: str) -> DataFrame:
        """Add each row's bin index as the ``output`` column."""
        if self.borders is None:
            return rows.withColumn(output, F.col(self.feature))
        if self.size == 1:
            return rows.withColumn(output, F.lit(0))
        splits = [-math.inf, *np.nextafter(self.borders, math.inf).tolist(), math.inf]
        return Bucketizer(
            splits=splits, inputCol=self.feature, outputCol=output
        ).transform(rows)


@dataclass
class Node:
    """A tree node with its bootstrap weight per class and, for internal nodes, its split."""

    weights: np.ndarray
    feature: int = 0
    gain: float = 0.0
    goes_left: np.ndarray | None = None
    children: Sequence["Node"] = ()


def find_bins(
    rows: DataFrame, row_count: int, features: Sequence[str], max_bins: int, seed: int
) -> list[FeatureBins]:
    """Compute approximate quantile bins for numeric features and one bin per categorical value."""
    fraction = min(
        max(max_bins * _BORDER_ROWS_PER_BIN, _MIN_BORDER_ROWS) / row_count, 1.0
    )
    sample = rows.select(*dict.fromkeys(features)).sample(fraction, seed).toArrow()

    def build_feature_bins(name: str) -> FeatureBins:
        if cardinality := nominal_size(rows, name):
            return FeatureBins(
                name, cardinality, try_subsets=2**cardinality - 2 <= max_bins
            )
        edges = _find_bin_edges(sample[name].to_numpy().astype(float), max_bins)
        return FeatureBins(name, len(edges) + 1, edges)

    return [build_feature_bins(name) for name in features]


def _find_bin_edges(sample: np.ndarray, max_bins: int) -> np.ndarray:
    """Return midpoints near the quantiles, shifting duplicate edges to the next midpoint."""
    values, counts = np.unique(sample[np.isfinite(sample)], return_counts=True)
    midpoints = values[:-1] / 2 + values[1:] / 2
    if len(values) > max_bins:
        cum_counts = counts.cumsum()
        steps = np.arange(1, max_bins)
        target_ranks = steps * cum_counts[-1] / max_bins
        nearest = np.searchsorted(
            (cum_counts[:-1] + cum_counts[1:]) / 2, target_ranks, side="right"
        )
        indices = np.maximum.accumulate(nearest - steps) + steps
        midpoints = midpoints[indices[indices < len(midpoints)]]
    return np.unique(midpoints)


def count_binned_rows(rows: DataFrame, bins: Sequence[FeatureBins]) -> DataFrame:
    """Count the rows for each combination of ``_class`` and feature bins."""
    return group_by_bins(
        rows, bins, F.col("_class").cast("int").alias("_class")
    ).count()


def group_by_bins(
    rows: DataFrame, bins: Sequence[FeatureBins], label: Column
) -> GroupedData:
    """Group rows by label and the bin index of each feature."""
    bin_cols = [f"_bin_{i}" for i in range(len(bins))]
    for feature_bins, name in zip(bins, bin_cols, strict=True):
        rows = feature_bins.apply(rows, name)
    return rows.groupBy(
        label, *(F.col(name).cast("int").alias(name) for name in bin_cols)
    )


def prune_unused_bins(
    roots: Sequence[Node], bins: Sequence[FeatureBins]
) -> list[FeatureBins]:
    """Drop the numeric bin edges that none of the given trees split on."""
    used_edges, level = [set() for _ in bins], roots
    while internal_nodes := [node for node in level if node.children]:
        for node in internal_nodes:
            used_edges[node.feature].add(node.goes_left.sum() - 1)
        level = [child for node in internal_nodes for child in node.children]
    return [
        (
            feature_bins
            if feature_bins.borders is None
            else FeatureBins(
                feature_bins.feature, len(indices) + 1, feature_bins.borders[indices]
            )
        )
        for feature_bins, indices in zip(bins, map(sorted, used_edges), strict=True)
    ]


def grow_trees(
    counts_df: DataFrame,
    bins: Sequence[FeatureBins],
    classes: int,
    trees: int,
    depth: int,
    seed: int,
) -> list[Node]:
    """Train a random forest and return the root of each tree.

    Only the selected splits and their class weights are collected to the driver. Each node
    considers a random subset of sqrt(n) features, or all n if there is only one tree. Apart from
    that, a tree does not depend on the number of trees after it.
    """
    features_per_node = len(bins) if trees == 1 else math.ceil(math.sqrt(len(bins)))
    bootstrap_rng, *feature_rngs = np.random.default_rng(seed % 2**64).spawn(1 + trees)
    roots = [Node(np.zeros(classes)) for _ in range(trees)]
    levels = [[root] for root in roots]
    routes = [[] for _ in roots]
    with cached(counts_df):
        # Bagging is seeded per partition, so partitioning and order must depend only on the data.
        num_partitions = math.ceil(counts_df.count() / TALLY_ROWS_PER_TASK)
        partitioned_df = counts_df.repartition(
            num_partitions, *counts_df.columns
        ).sortWithinPartitions(*counts_df.columns)
        bootstrap_fn = partial(
            _bootstrap_partition, trees=trees, seed=int(bootstrap_rng.integers(2**63))
        )
        with cached(
            partitioned_df.mapInArrow(bootstrap_fn, "block binary")
        ) as blocks_df:
            while any(levels) and len(routes[0]) < max(depth, 1):
                candidate_features = [
                    [rng.permutation(len(bins))[:features_per_node] for _ in level]
                    for rng, level in zip(feature_rngs, levels, strict=True)
                ]
                histogram_fn = partial(
                    _build_histograms,
                    bins=bins,
                    classes=classes,
                    routes=routes,
                    offered=candidate_features,
                )
                for split in _find_best_splits(
                    blocks_df.mapInArrow(histogram_fn, _HISTOGRAM), bins, classes
                ):
                    _apply_split(levels[split.tree][split.node], split)
                for tree, level in enumerate(levels):
                    levels[tree], route = _build_next_level(
                        level, max(feature_bins.size for feature_bins in bins)
                    )
                    routes[tree].append(route)
    return [_prune_tree(root) if depth else Node(root.weights) for root in roots]


def _bootstrap_partition(
    batches: Iterator[pa.RecordBatch], trees: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Serialize a partition of binned rows into one block, with bootstrap weights for each tree."""
    if not (batch_list := list(batches)):
        return
    columns = pa.Table.from_batches(batch_list).columns
    if any(column.null_count for column in columns):
        raise ValueError("a forest cannot learn from null features or labels")
    labels, *binned, counts = (column.to_numpy() for column in columns)
    rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
    bootstrap_weights = [_draw(rng, counts) for _ in range(trees)]
    yield pa.record_batch(
        {"block": [pickle.dumps((labels, np.stack(binned), bootstrap_weights))]}
    )


def _draw(rng: np.random.Generator, copies: np.ndarray) -> np.ndarray:
    weights = rng.poisson(copies)
    return weights.astype(np.min_scalar_type(weights.max()))


def _build_histograms(
    batches: Iterator[pa.RecordBatch],
    bins: Sequence[FeatureBins],
    classes: int,
    routes: Sequence[Sequence[Route]],
    offered: Sequence[Sequence[np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    """Yield sparse (bin, class) weight histograms for each active node and candidate feature."""
    for block in (block for batch in batches for block in batch["block"]):
        labels, binned, bootstrap_weights = pickle.loads(block.as_buffer())
        for tree, tree_weights in enumerate(bootstrap_weights):
            row_indices, nodes = _route_to_nodes(
                binned, np.flatnonzero(tree_weights), routes[tree]
            )
            row_labels = labels[row_indices]
            weights = tree_weights[row_indices].astype(float)
            histograms = []
            for feature, feature_bins in enumerate(bins):
                slots_per_node = feature_bins.size * classes
                keys = (
                    nodes * feature_bins.size + binned[feature][row_indices]
                ) * classes + row_labels
                keys, sums = _sum_weights_by_key(keys, weights)
                offsets = np.searchsorted(
                    keys, np.arange(len(offered[tree]) + 1) * slots_per_node
                )
                for node, node_slice in enumerate(map(slice, offsets, offsets[1:])):
                    if (
                        node_slice.start < node_slice.stop
                        and feature in offered[tree][node]
                    ):
                        serialized = pickle.dumps(
                            (keys[node_slice] - node * slots_per_node, sums[node_slice])
                        )
                        histograms.append(
                            {
                                "tree": tree,
                                "node": node,
                                "feature": feature,
                                "weights": serialized,
                            }
                        )
            if histograms:
                yield pa.RecordBatch.from_pylist(histograms)


def _route_to_nodes(
    binned: np.ndarray, row_indices: np.ndarray, routes: Sequence[Route]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices that reach an active node, and each node's index within its level."""
    nodes = np.zeros(len(row_indices), int)
    for features, child_indices in routes:
        bin_indices = binned.take(features[nodes] * binned.shape[1] + row_indices)
        nodes = child_indices.take(nodes * child_indices.shape[1] + bin_indices)
        if not (is_active := nodes >= 0).all():
            row_indices = row_indices[is_active]
            nodes = nodes[is_active]
    return row_indices, nodes


def _sum_weights_by_key(
    keys: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the total weight per key. Weights must be positive."""
    if keys.max(initial=0) > _DENSE_SLOTS_PER_KEY * len(keys):
        distinct_keys, inverse = np.unique(keys, return_inverse=True)
        return distinct_keys, np.bincount(inverse, weights)
    sums = np.bincount(keys, weights)
    distinct_keys = np.flatnonzero(sums > 0)
    return distinct_keys, sums[distinct_keys]


def _find_best_splits(
    histograms_df: DataFrame, bins: Sequence[FeatureBins], classes: int
) -> list[Row]:
    """Merge each node's histograms and select its best split. Ties go to the first feature and bin."""

    def select_node_split(
        key: tuple[pa.Scalar, ...], histogram_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        totals = {}
        for record in (
            record for batch in histogram_batches for record in batch.to_pylist()
        ):
            feature, (slots, weights) = record["feature"], pickle.loads(
                record["weights"]
            )
            if feature not in totals:
                totals[feature] = np.zeros(bins[feature].size * classes)
            totals[feature][slots] += weights
        splits = (
            {
                "feature": feature,
                **_find_best_split(total.reshape(-1, classes), bins[feature]),
            }
            for feature, total in sorted(totals.items())
        )
        node_key = {"tree": key[0].as_py(), "node": key[1].as_py()}
        yield pa.RecordBatch.from_pylist(
            [node_key | max(splits, key=lambda split: split["gain"])]
        )

    return (
        histograms_df.groupBy("tree", "node")
        .applyInArrow(select_node_split, _SPLIT)
        .collect()
    )


def gini_impurity(weights: np.ndarray) -> np.ndarray:
    """Compute the Gini impurity of class weights along the last axis, or 0 if they sum to 0."""
    squared_total = weights.sum(axis=-1) ** 2
    return (squared_total - (weights**2).sum(axis=-1)) / np.maximum(squared_total, 1)


def _find_best_split(histogram: np.ndarray, bins: FeatureBins) -> dict:
    """Find the split of a (bin, class) histogram with the largest impurity decrease.

    Numeric features are split at a bin edge. Low-cardinality categorical features are searched
    over all subsets; high-cardinality ones are split in order of per-category impurity. The first
    candidate puts all bins on one side and has zero gain.
    """
    total = histogram.sum(axis=0)
    bin_indices = np.arange(bins.size)
    observed_weights = histogram[:, total > 0]
    if bins.try_subsets:
        subsets = (np.arange(2 ** (bins.size - 1))[:, None] >> bin_indices) & 1
        left_candidates = subsets @ observed_weights
    else:
        order = (
            np.argsort(gini_impurity(observed_weights), kind="stable")
            if bins.borders is None
            else bin_indices
        )
        left_candidates = (
            observed_weights[order].cumsum(axis=0) - observed_weights[order]
        )
    parent = observed_weights.sum(axis=0)
    impurity_decreases = (
        child.sum(axis=1) * (gini_impurity(parent) - gini_impurity(child))
        for child in (left_candidates, parent - left_candidates)
    )
    gains = sum(impurity_decreases) / parent.sum()
    best_index = gains.argmax()
    goes_left = (
        subsets[best_index] > 0
        if bins.try_subsets
        else np.isin(bin_indices, order[:best_index])
    )
    left_weights = histogram[goes_left].sum(axis=0)
    return {
        "gain": gains[best_index],
        "goes_left": goes_left,
        "left": left_weights,
        "total": total,
    }


def _apply_split(node: Node, split: Row) -> None:
    node.weights, left_weights = np.array(split.total), np.array(split.left)
    if split.gain > 0:
        node.feature, node.gain = split.feature, split.gain
        node.goes_left = np.array(split.goes_left)
        node.children = Node(left_weights), Node(node.weights - left_weights)


def _build_next_level(
    level: Sequence[Node], max_bin_count: int
) -> tuple[list[Node], Route]:
    """Return the impure child nodes and their routing table, in which -1 marks a leaf."""
    impure_nodes = []
    child_indices = np.full((len(level), max_bin_count), -1)
    for node_index, node in enumerate(level):
        for child, is_left in zip(node.children, (True, False), strict=False):
            if np.count_nonzero(child.weights) > 1:
                child_indices[node_index, np.flatnonzero(node.goes_left == is_left)] = (
                    len(impure_nodes)
                )
                impure_nodes.append(child)
    return impure_nodes, (
        np.array([node.feature for node in level], int),
        child_indices,
    )


def _prune_tree(node: Node) -> Node:
    """Merge sibling leaves that predict the same class, as MLlib does."""
    node.children = [_prune_tree(child) for child in node.children]
    predictions = [
        child.weights.argmax() for child in node.children if not child.children
    ]
    return (
        Node(node.weights)
        if len(predictions) == 2 and len(set(predictions)) == 1
        else node
    )
