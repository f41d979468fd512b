"""Random forest classifiers, backed by MLlib models, with one class per application count."""

import math
from collections import Counter
from collections.abc import Iterator, Sequence, Set
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from itertools import product
from threading import Lock

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobforecast.models.metrics import TUNING_METRICS, regression_metrics
from jobforecast.models.tallied_trees import (
    FeatureBins,
    Node,
    prune_unused_bins,
    find_bins,
    group_by_bins,
    grow_trees,
    count_binned_rows,
)
from jobforecast.models.tree_files import to_mllib_forest
from jobforecast.operators.categories import declare_nominal, nominal_size
from jobforecast.operators.cleaning import MISSING_SENTINEL
from jobforecast.operators.features import assemble_features
from jobforecast.operators.layout import cached, repartition_deterministically
from jobforecast.operators.lookups import Lookup, join_lookups
from jobforecast.operators.splits import SEED, fold
from jobforecast.sources.folders import read_json, write_json
from jobforecast.sources.tables import create_local_dataframe

# Even small training sets are partitioned, so a fit or a search runs at least this many tasks.
MIN_TASKS_PER_FIT = 6
MIN_TASKS_PER_SEARCH = 18
MAX_CONCURRENT_FITS = 32

# Binned counts can be far smaller than the input, so fitting them uses only about this many cores.
CORES_PER_HISTOGRAM_FIT = 2

# Each task builds and shuffles every histogram in the forest, regardless of its row count. One row
# per this many histogram cells keeps that overhead small. The cap limits cached rows per task.
HISTOGRAM_CELLS_PER_ROW = 40
MAX_GROWN_PARTITION_ROWS = 1_000_000

# Votes are summed in row blocks that fit in the CPU cache.
_VOTE_BLOCK_ROWS = 128


@dataclass(frozen=True)
class ForestSettings:
    """Forest hyperparameters. ``max_bins`` is raised if a categorical feature has more values.

    ``max_memory_mb`` limits histogram memory per task; higher values mean fewer training passes.
    ``rows_per_partition`` determines the number of tasks; beyond a few tasks it is raised if the
    histograms would cost more than the rows. Both affect random sampling, so neither is derived
    from the hardware: the same data and settings produce the same trees on any cluster.

    MLlib visits every row for every tree and level. Above ``tally_above`` training rows, the trees
    are built by the same algorithm from binned counts of all rows, with different random draws.
    """

    num_trees: int = 19
    max_depth: int = 5
    max_bins: int = 316
    max_memory_mb: int = 256
    rows_per_partition: int = 50_000
    seed: int = SEED
    tally_above: int = 300_000


@dataclass(frozen=True)
class ForestCandidate:
    """One combination of features and settings in a hyperparameter search."""

    features: tuple[str, ...]
    settings: ForestSettings


@dataclass(frozen=True)
class CountForest:
    """A trained forest whose class i maps to ``counts[i]``, the i-th smallest training label.

    Indexing only the observed counts prevents an outlier label from adding thousands of classes.
    ``fill`` replaces missing numeric values. ``leaves``, available once the forest is saved, holds
    each tree's leaf class probabilities. ``bins``, available if it was trained on binned counts,
    groups the values of each feature that no split separates.
    """

    features: Sequence[str]
    counts: Sequence[float]
    model: RandomForestClassificationModel
    fill: float = MISSING_SENTINEL
    leaves: Sequence[np.ndarray] = ()
    bins: Sequence[FeatureBins] = ()

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CountForest":
        """Load a forest written by :meth:`save`."""
        model = (
            RandomForestClassificationModel.read().session(spark).load(f"{path}/trees")
        )
        leaf_probs = _read_leaf_probabilities(spark, f"{path}/trees")
        return cls(
            **read_json(spark, f"{path}/forest.json"), model=model, leaves=leaf_probs
        )

    def save(self, spark: SparkSession, path: str) -> "CountForest":
        """Save the forest to a new folder and return a copy with ``leaves`` for faster scoring."""
        self.model.write().session(spark).save(f"{path}/trees")
        metadata = {"features": self.features, "counts": self.counts, "fill": self.fill}
        write_json(spark, f"{path}/forest.json", metadata)
        return replace(self, leaves=_read_leaf_probabilities(spark, f"{path}/trees"))

    def score(self, rows: DataFrame) -> DataFrame:
        """Add a ``prediction`` column with the most probable count."""
        if self.leaves:
            classified_df = self._route(rows).withColumn(
                "_predicted", _predict_class(self.leaves)
            )
        else:
            classified_df = self._classify(rows)
        prediction = F.lit(list(self.counts))[F.col("_predicted").cast("int")]
        return classified_df.select(*rows.columns, prediction.alias("prediction"))

    def measure(self, rows: DataFrame, label: str) -> DataFrame:
        """Compute :func:`regression_metrics` for the :meth:`score` predictions on labelled rows.

        Summing the votes for every class costs far more than finding a row's leaves. Rows that
        reach the same leaves get the same prediction, so they are grouped and scored once. Rows in
        the same ``bins`` reach the same leaves, so the trees are also traversed once per group.
        """
        # Each split tests one feature, so a group's per-feature minimums reach that group's leaves.
        feature_mins = [
            F.min(name).alias(name) for name in dict.fromkeys(self.features)
        ]
        weighted_df = rows.withColumn("_copies", F.lit(1))
        total_weight = F.sum("_copies").alias("_copies")
        if self.bins:
            weighted_df = group_by_bins(weighted_df, self.bins, F.col(label)).agg(
                total_weight, *feature_mins
            )
        leaf_groups_df = (
            self._route(weighted_df)
            .groupBy("_leaves", label)
            .agg(total_weight, *feature_mins)
            .groupBy("_leaves")
            .agg(
                F.collect_list(F.struct(label, "_copies")).alias("_labels"),
                *feature_mins,
            )
        )
        scored_df = self.score(leaf_groups_df).select("prediction", F.inline("_labels"))
        return regression_metrics(scored_df, label, copies="_copies")

    def score_ranges(
        self, rows: DataFrame, low_quantile: float = 0.1, high_quantile: float = 0.9
    ) -> DataFrame:
        """Add the ``expected`` count and its predicted ``low`` and ``high`` quantiles."""
        counts = np.array(self.counts)

        @F.pandas_udf("expected double, low double, high double")
        def summarize_distribution(probabilities: pd.Series) -> pd.DataFrame:
            class_probs = np.stack(probabilities.to_numpy())
            cdf = class_probs[:, :-1].cumsum(axis=1)
            lows, highs = (
                counts[(cdf < q).sum(axis=1)] for q in (low_quantile, high_quantile)
            )
            expected = (class_probs * counts).sum(axis=1)
            return pd.DataFrame({"expected": expected, "low": lows, "high": highs})

        summary = summarize_distribution(vector_to_array("_probability"))
        return (
            self._classify(rows)
            .withColumn("_range", summary)
            .select(*rows.columns, "_range.*")
        )

    def importances(self) -> dict[str, float]:
        """Return impurity-based feature importances, or uniform ones if no tree has a split."""
        importances = self.model.featureImportances.toArray()
        if not importances.any():
            return dict.fromkeys(self.features, 1 / len(self.features))
        return dict(zip(self.features, importances.tolist(), strict=True))

    def _classify(self, rows: DataFrame) -> DataFrame:
        return self.model.transform(assemble_features(rows, self.features, "_features"))

    def _route(self, rows: DataFrame) -> DataFrame:
        assembled_df = assemble_features(rows, self.features, "_features")
        return self.model.transform(assembled_df, {self.model.leafCol: "_leaves"})


def _read_leaf_probabilities(spark: SparkSession, path: str) -> list[np.ndarray]:
    """Read each saved tree's class probabilities, one row per leaf in MLlib's leaf index order."""
    nodes_df = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*")
    leaves = (
        nodes_df.where(F.col("leftChild") < 0)
        .select("treeID", "id", "impurityStats")
        .toArrow()
    )
    sorted_leaves = leaves.sort_by([("treeID", "ascending"), ("id", "ascending")])
    tree_ids = sorted_leaves["treeID"].to_numpy()
    weights = np.stack(sorted_leaves["impurityStats"].to_numpy())
    totals = weights.sum(axis=1, keepdims=True)
    class_probs = weights / np.where(totals > 0, totals, 1)
    return [class_probs[tree_ids == tree_id] for tree_id in np.unique(tree_ids)]


def _predict_class(trees: Sequence[np.ndarray]) -> Column:
    """Predict the class by soft voting over ``_leaves``, avoiding MLlib's per-row normalisation."""

    @F.arrow_udf("long")
    def soft_vote(leaves: pa.Array) -> pa.Array:
        leaf_ids = leaves.flatten().to_numpy().astype(int).reshape(-1, len(trees))
        predictions = [
            sum(tree[leaf] for tree, leaf in zip(trees, block.T, strict=True)).argmax(
                axis=1
            )
            for block in np.split(
                leaf_ids, range(_VOTE_BLOCK_ROWS, len(leaf_ids), _VOTE_BLOCK_ROWS)
            )
        ]
        return pa.array(np.concatenate(predictions))

    return soft_vote(vector_to_array("_leaves"))


@dataclass(frozen=True)
class TrainingSet:
    """Cached training data with ``_class`` and ``_fold`` columns, shared across forest fits.

    ``sizes`` holds the ``num_trees`` values that will be requested.
    """

    rows: DataFrame
    label: str
    partitions: int
    counts: Sequence[float]
    fold_sizes: Counter
    sizes: Set[int] = frozenset()
    _grown: dict = field(default_factory=dict, init=False, repr=False)

    def train(self, candidate: ForestCandidate, held_out_fold: int = -1) -> CountForest:
        """Train a forest on all rows, excluding ``held_out_fold`` if given."""
        features = candidate.features
        settings = self._with_enough_bins(candidate).settings
        row_count = self._row_count(held_out_fold)
        if not row_count:
            raise ValueError(
                "a forest needs at least one training row with a usable label"
            )
        train_df = self.rows.where(F.col("_fold") != held_out_fold)
        classifier = RandomForestClassifier(
            featuresCol="_features",
            labelCol="_class",
            weightCol="_weight",
            predictionCol="_predicted",
            probabilityCol="_probability",
            rawPredictionCol="_votes",
            numTrees=settings.num_trees,
            maxDepth=settings.max_depth,
            maxBins=settings.max_bins,
            maxMemoryInMB=settings.max_memory_mb,
            seed=settings.seed,
        )
        if row_count > settings.tally_above:
            roots, bins = self._tallied_trees(
                train_df, features, settings, held_out_fold
            )
            model = to_mllib_forest(train_df.sparkSession, classifier, roots, bins)
            return CountForest(
                features, self.counts, model, bins=prune_unused_bins(roots, bins)
            )
        padded_df = _pad_with_zero_weight_rows(
            train_df, self._largest_category(features) - row_count
        )
        model = classifier.fit(assemble_features(padded_df, features, "_features"))
        return CountForest(features, self.counts, model)

    def cross_validate(
        self, candidates: Sequence[ForestCandidate], folds: int
    ) -> list[dict[str, float]]:
        """Return each candidate's mean validation ``rmse``, ``mae`` and ``r2``.

        A metric is NaN if it is undefined for any fold. Forests train concurrently, but only enough
        to saturate the cores, since each fit caches its rows or their binned counts. Candidates
        that are identical after adjusting ``max_bins`` are deduplicated.
        """
        spark = self.rows.sparkSession
        requested_trials = list(
            product(map(self._with_enough_bins, candidates), range(folds))
        )
        unique_trials = list(dict.fromkeys(requested_trials))

        @inheritable_thread_target(spark)
        def evaluate_trial(
            trial: tuple[ForestCandidate, int],
        ) -> tuple[float | None, ...]:
            validation_df = self.rows.where(F.col("_fold") == trial[1])
            metrics_df = self.train(*trial).measure(validation_df, self.label)
            return tuple(metrics_df.select(*TUNING_METRICS).first())

        cores = spark.sparkContext.defaultParallelism
        all_binned = all(
            self._row_count(fold_id) > c.settings.tally_above
            for c, fold_id in unique_trials
        )
        cores_per_fit = CORES_PER_HISTOGRAM_FIT if all_binned else self.partitions
        max_workers = min(math.ceil(1.5 * cores / cores_per_fit), MAX_CONCURRENT_FITS)
        with ThreadPoolExecutor(max_workers) as pool:
            scores_by_trial = dict(
                zip(unique_trials, pool.map(evaluate_trial, unique_trials), strict=True)
            )
        scores = np.array([scores_by_trial[trial] for trial in requested_trials], float)
        mean_scores = scores.reshape(len(candidates), folds, -1).mean(axis=1).tolist()
        return [
            dict(zip(TUNING_METRICS, values, strict=True)) for values in mean_scores
        ]

    def _tallied_trees(
        self,
        rows: DataFrame,
        features: Sequence[str],
        settings: ForestSettings,
        held_out_fold: int,
    ) -> tuple[list[Node], list[FeatureBins]]:
        """Build trees from binned counts and return their roots and the feature bins.

        Multi-tree forests that differ only in ``num_trees`` share their leading trees, so the
        largest is built once and cached.
        """
        max_trees = (
            max({settings.num_trees, *self.sizes}) if settings.num_trees > 1 else 1
        )
        cache = self._grown if len(self.sizes) > 1 else {}
        cache_key = (
            tuple(features),
            replace(settings, num_trees=max_trees),
            held_out_fold,
        )
        lock, cache_entry = cache.setdefault(cache_key, (Lock(), []))
        with lock:
            if not cache_entry:
                row_count = self._row_count(held_out_fold)
                seed = settings.seed
                bins = find_bins(rows, row_count, features, settings.max_bins, seed)
                bin_counts_df = count_binned_rows(rows, bins).coalesce(self.partitions)
                roots = grow_trees(
                    bin_counts_df,
                    bins,
                    len(self.counts),
                    max_trees,
                    settings.max_depth,
                    seed,
                )
                cache_entry += roots, bins
        roots, bins = cache_entry
        return roots[: settings.num_trees], bins

    def _row_count(self, held_out_fold: int) -> int:
        return self.fold_sizes.total() - self.fold_sizes[held_out_fold]

    def _largest_category(self, features: Sequence[str]) -> int:
        return max(nominal_size(self.rows, name) for name in features)

    def _with_enough_bins(self, candidate: ForestCandidate) -> ForestCandidate:
        max_bins = max(
            candidate.settings.max_bins, self._largest_category(candidate.features)
        )
        return replace(
            candidate, settings=replace(candidate.settings, max_bins=max_bins)
        )


def _pad_with_zero_weight_rows(rows: DataFrame, pad_count: int) -> DataFrame:
    """Set ``_weight`` to one on the input rows and append ``pad_count`` zero-weight rows.

    A categorical feature needs one bin per value, but MLlib caps the bins at the row count. The
    padding raises that cap without contributing to any split or leaf.
    """
    weighted_df = rows.withColumn("_weight", F.lit(1.0))
    if pad_count <= 0:
        return weighted_df
    zero_cols = (F.lit(0).cast(column.dataType) for column in weighted_df.schema)
    return weighted_df.union(
        rows.sparkSession.range(pad_count, numPartitions=1).select(*zero_cols)
    )


def _max_histogram_cells(
    candidate: ForestCandidate, rows: DataFrame, classes: int
) -> int:
    """Return an upper bound on the histogram cells per task across all levels of a forest."""
    features = candidate.features
    settings = candidate.settings
    num_nodes = settings.num_trees * (2**settings.max_depth - 1)
    features_per_node = math.ceil(math.sqrt(len(features)))
    num_bins = max(settings.max_bins, *(nominal_size(rows, name) for name in features))
    return num_nodes * features_per_node * num_bins * classes


def _partition_count(
    row_count: int, rows_per_partition: int, histogram_cells: int
) -> int:
    """Choose a partition count that targets ``rows_per_partition``.

    Beyond a few partitions, each is made large enough to amortize its histogram overhead.
    """
    min_efficient_rows = min(
        histogram_cells / HISTOGRAM_CELLS_PER_ROW, MAX_GROWN_PARTITION_ROWS
    )
    min_partitions = min(row_count / rows_per_partition, MIN_TASKS_PER_FIT)
    return math.ceil(
        max(min_partitions, row_count / max(rows_per_partition, min_efficient_rows))
    )


@contextmanager
def training_set(
    rows: DataFrame,
    label: str,
    candidates: Sequence[ForestCandidate],
    folds: int | None = None,
) -> Iterator[TrainingSet]:
    """Repartition and cache numeric rows with a count label. ``folds`` requires split rows.

    The input is read twice, so pass a materialized table. Only the fold sizes and the distinct
    labels, which the model stores anyway, are collected to the driver.
    """
    features = dict.fromkeys(name for c in candidates for name in c.features)
    projected_df = rows.select(
        label, *features, (fold(folds) if folds else F.lit(0)).alias("_fold")
    )
    group_counts = (
        projected_df.groupingSets([[label], ["_fold"]], label, "_fold")
        .count()
        .collect()
    )
    labels = sorted(value for value, fold_id, _ in group_counts if fold_id is None)
    fold_sizes = Counter(
        {fold_id: size for _, fold_id, size in group_counts if fold_id is not None}
    )

    # Bagging is seeded per partition, so the partition count must not depend on cluster size.
    min_partitions = (
        MIN_TASKS_PER_SEARCH / (len(candidates) * folds) if folds else MIN_TASKS_PER_FIT
    )
    rows_per_partition = min(c.settings.rows_per_partition for c in candidates)
    max_cells = max(
        _max_histogram_cells(c, projected_df, len(labels)) for c in candidates
    )
    num_partitions = max(
        math.ceil(min_partitions),
        _partition_count(fold_sizes.total(), rows_per_partition, max_cells),
    )
    classes_df = create_local_dataframe(
        rows.sparkSession, enumerate(labels), "_class double, value double"
    )
    lookup = Lookup(classes_df.toDF("_class", label), [label], size=32 * len(labels))
    indexed_df = repartition_deterministically(
        join_lookups(projected_df, lookup), num_partitions
    )
    forest_sizes = {c.settings.num_trees for c in candidates}
    with cached(declare_nominal(indexed_df, "_class", len(labels))) as cached_df:
        yield TrainingSet(
            cached_df, label, num_partitions, labels, fold_sizes, forest_sizes
        )


def fit_forest(
    rows: DataFrame,
    label: str,
    features: Sequence[str],
    settings: ForestSettings | None = None,
) -> CountForest:
    """Fit a forest on numeric rows with a count label, independent of order and partitioning."""
    candidate = ForestCandidate(tuple(features), settings or ForestSettings())
    with training_set(rows, label, [candidate]) as dataset:
        return dataset.train(candidate)
