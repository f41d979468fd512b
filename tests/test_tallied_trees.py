from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import functions as F

from jobforecast.models import tallied_trees
from jobforecast.models.forest import (
    CountForest,
    ForestCandidate,
    ForestSettings,
    fit_forest,
    training_set,
)
from jobforecast.models.metrics import regression_metrics
from jobforecast.models.tallied_trees import find_bins, grow_trees, count_binned_rows
from jobforecast.models.tuning import ForestGrid
from jobforecast.operators.categories import declare_nominal
from jobforecast.operators.features import assemble_features
from jobforecast.sources.tables import create_local_dataframe
from tests.support import assert_same_rows, collect_multiset

TALLIED_FOREST_SETTINGS = ForestSettings(
    num_trees=3, max_depth=3, max_bins=32, tally_above=0
)


def create_synthetic_ads(spark, num_states=5):
    rng = np.random.default_rng(3)
    visits = rng.geometric(0.05, 6000)
    cpa = rng.normal(0, 1, 6000)
    state = rng.integers(num_states, size=6000)
    y = rng.poisson(visits / 10 + 2 * (cpa > 0.3) + 3 * (state % 2)).clip(max=9)
    rows = np.column_stack([visits, cpa, state, y]).tolist()
    ads = create_local_dataframe(
        spark, rows, "visits double, cpa double, state double, y double"
    )
    return declare_nominal(ads, "state", num_states)


def get_tree_rules(forest):
    return [tree.toDebugString.splitlines()[1:] for tree in forest.model.trees]


def test_grid_search_on_large_input_skips_row_level_training(spark, monkeypatch):
    monkeypatch.setattr(
        RandomForestClassifier, "fit", lambda *_: pytest.fail("trained on rows")
    )
    columns = [
        "double(id % 20) AS visits",
        "double(id % 20 div 10) AS y",
        "5 * id AS draw",
    ]
    df = spark.range(620_000).selectExpr(*columns)
    result = ForestGrid({1: ("visits",)}, [32], [2, 3], folds=2).search(df, "y")
    assert [scores["rmse"] for scores in result.scores.values()] == [0, 0]
    assert result.forest.model.getNumTrees == 2


@pytest.mark.parametrize("states", [5, 6, 7, 30])
def test_tree_matches_mllib_without_bagging(spark, monkeypatch, states):
    monkeypatch.setattr(tallied_trees, "_draw", lambda rng, counts: counts)
    ads = create_synthetic_ads(spark, states)
    features = ["visits", "cpa", "state"]
    actual = fit_forest(
        ads, "y", features, replace(TALLIED_FOREST_SETTINGS, num_trees=1, max_depth=4)
    )
    classifier = RandomForestClassifier(
        featuresCol="_features",
        labelCol="y",
        probabilityCol="_probability",
        numTrees=1,
        maxDepth=4,
        maxBins=32,
        bootstrap=False,
    )
    expected = replace(
        actual, model=classifier.fit(assemble_features(ads, features, "_features"))
    )
    assert actual.model.totalNumNodes == expected.model.totalNumNodes
    assert actual.importances() == pytest.approx(expected.importances())
    assert_same_rows(actual.score_ranges(ads), expected.score_ranges(ads))


def test_every_row_is_counted_and_bootstrapped_independently(spark):
    df = spark.range(40_000).selectExpr(
        "double(id) AS visits", "double(id % 2) AS _class"
    )
    bins = find_bins(df, 40_000, ["visits"], 4, seed=1)
    bin_counts_df = count_binned_rows(df, bins)
    assert tuple(bin_counts_df.agg(F.count("*"), F.sum("count")).first()) == (8, 40_000)
    sample_sizes = [
        root.weights.sum()
        for root in grow_trees(bin_counts_df, bins, 2, 200, depth=1, seed=1)
    ]
    assert np.mean(sample_sizes) == pytest.approx(40_000, abs=60)
    assert np.std(sample_sizes) == pytest.approx(40_000**0.5, rel=0.2)


def test_trees_are_reused_across_forest_sizes_and_match_standalone_fit(
    spark, monkeypatch
):
    ads = create_synthetic_ads(spark)
    features = ("visits", "cpa", "state")
    roots_per_call = []
    standalone_forest = fit_forest(
        ads.orderBy(F.desc("cpa")).repartition(7),
        "y",
        features,
        TALLIED_FOREST_SETTINGS,
    )

    def spy_grow_trees(*args):
        roots_per_call.append(roots := grow_trees(*args))
        return roots

    monkeypatch.setattr("jobforecast.models.forest.grow_trees", spy_grow_trees)
    candidates = [
        ForestCandidate(features, replace(TALLIED_FOREST_SETTINGS, num_trees=n))
        for n in (3, 4)
    ]
    with training_set(ads, "y", candidates) as training:
        three_tree_rules, four_tree_rules = (
            get_tree_rules(training.train(candidate)) for candidate in candidates
        )
    assert (len(roots_per_call), len(set(map(tuple, four_tree_rules)))) == (1, 4)
    assert three_tree_rules == four_tree_rules[:3] == get_tree_rules(standalone_forest)


@pytest.mark.parametrize("row_count", [2_000, 20_000])
def test_grid_search_groups_rows_by_split_bin_before_scoring(
    spark, monkeypatch, row_count
):
    routed_row_counts = []
    original_route = CountForest._route

    def spy_route(forest, df):
        routed_row_counts.append(df.count())
        return original_route(forest, df)

    monkeypatch.setattr(CountForest, "_route", spy_route)
    columns = ["double(id) AS visits", "double(id % 3) AS y", "20 * id AS draw"]
    majority_label = F.when(
        F.col("visits") % 7 > 0, (F.col("visits") > row_count / 2).cast("double")
    )
    df = (
        spark.range(row_count)
        .selectExpr(*columns)
        .withColumn("y", F.coalesce(majority_label, "y"))
    )
    grid = ForestGrid({1: ("visits",)}, [32], [1], folds=2)
    grid.search(df, "y", replace(TALLIED_FOREST_SETTINGS, max_depth=1))
    # Each fold's tree has a single split with three distinct labels on each side.
    assert routed_row_counts == [6, 6]


@pytest.mark.parametrize(("depth", "row_count"), [(4, 10_000), (0, 10_000), (4, 0)])
def test_binned_metrics_match_row_level_metrics(spark, depth, row_count):
    ads = create_synthetic_ads(spark)
    forest = fit_forest(
        ads,
        "y",
        ["visits", "cpa", "state"],
        replace(TALLIED_FOREST_SETTINGS, max_depth=depth),
    )
    thresholds = np.arange(-2, 100, 0.5)
    visits = np.concatenate(
        [thresholds, np.nextafter(thresholds, np.inf), [-0.0, -1e300, 1e300]]
    )
    unseen_rows = [
        (value, n % 5 - 2, n % 6, n % 12 + 0.5)
        for n, value in enumerate(visits.tolist())
    ]
    df = ads.union(
        create_local_dataframe(spark, unseen_rows * 2, ads.schema.toDDL())
    ).limit(row_count)
    assert_same_rows(
        forest.measure(df, "y"), regression_metrics(forest.score(df), "y"), 1e-8
    )


def test_tallied_forest_save_load_round_trip(spark, tmp_path):
    ads = create_synthetic_ads(spark)
    forest = fit_forest(ads, "y", ["visits", "state"], TALLIED_FOREST_SETTINGS)
    forest.save(spark, f"{tmp_path}/model")
    assert_same_rows(
        CountForest.load(spark, f"{tmp_path}/model").score(ads), forest.score(ads)
    )


@pytest.mark.parametrize(
    ("visits", "y", "depth"),
    [("id", "4", 3), ("1", "4 + id div 90", 3), ("id", "4 + id div 90", 0)],
)
def test_trees_without_splits_predict_majority_class(spark, visits, y, depth):
    df = spark.range(100).selectExpr(f"double({visits}) AS visits", f"double({y}) AS y")
    forest = fit_forest(
        df, "y", ["visits"], replace(TALLIED_FOREST_SETTINGS, max_depth=depth)
    )
    assert forest.model.totalNumNodes == 3
    assert collect_multiset(forest.score(df).select("prediction")) == {(4,): 100}
