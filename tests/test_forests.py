import numpy as np
import pytest
from pyspark.sql import functions as F

from jobforecast.models.forest import (
    CountForest,
    ForestCandidate,
    ForestSettings,
    TrainingSet,
    fit_forest,
    training_set,
)
from jobforecast.models.metrics import regression_metrics
from jobforecast.models.tuning import ForestGrid
from jobforecast.operators.categories import CategoryIndex
from jobforecast.operators.features import assemble_features
from jobforecast.operators.layout import repartition_deterministically
from jobforecast.plans import forests
from jobforecast.sources.tables import load_table, create_local_dataframe
from jobforecast.workflows.forecasts import Forecast, forest_forecast
from tests import brute_force as plain
from tests.support import assert_same_rows, collect_multiset, sample_dir

SMALL_FOREST = ForestSettings(num_trees=5, max_bins=32)


def load_ads_with_count_labels(data_dir):
    return plain.history(data_dir, "paid_history").query("y >= 0 and y % 1 == 0")


def r2(labels, predictions):
    return 1 - ((labels - predictions) ** 2).mean() / labels.var(ddof=0)


@pytest.fixture(scope="module")
def noisy_ads(spark):
    rng = np.random.default_rng(1)
    rows = [
        (float(x), float(x // 10 + rng.integers(3))) for x in rng.integers(0, 80, 400)
    ]
    return create_local_dataframe(spark, rows, "visits double, y double")


def test_forecast_is_accurate_on_held_out_ads(spark, tmp_path):
    ads = load_ads_with_count_labels(sample_dir("sf0.01"))
    scored_df = forests.forest_forecast(spark, sample_dir("sf0.01"), f"{tmp_path}/out")
    test_ads = ads[~ads.train][["jobid", "clientid", "y", "cpa", "visits"]]
    assert_same_rows(scored_df.drop("prediction"), plain.to_row_tuples(test_ads))

    scored_pdf = scored_df.toPandas()
    forecast = Forecast(spark, f"{tmp_path}/out")
    assert set(scored_pdf.prediction) <= set(ads[ads.train].y)
    assert forecast.report.r2 == pytest.approx(
        r2(scored_pdf.applications, scored_pdf.prediction)
    )
    assert forecast.report.r2 > 0.7 and forecast.report.passed
    assert forecast.report.rejected_rows == forecast.rejected.count() == 6000 - len(ads)

    reloaded = CountForest.load(spark, f"{tmp_path}/out/model")
    assert_same_rows(reloaded.score(scored_df.drop("prediction")), scored_df)


def test_preview_returns_first_sorted_forecast_rows(spark, messy_dir):
    forecast = forests.forest_forecast(spark, messy_dir).toPandas()
    first_rows = plain.to_row_tuples(
        forecast.sort_values(list(forecast.columns)).head(50)
    )
    expected = [(row_no, *row) for row_no, row in enumerate(first_rows, start=1)]
    assert_same_rows(
        forests.preview_forest_predictions(spark, messy_dir, limit=50), expected
    )


def test_supports_large_counts_as_class_labels(spark):
    df = create_local_dataframe(
        spark, [(0, 0), (1, 150), (2, 10**9)] * 30, "visits double, y double"
    )
    scored_df = fit_forest(df, "y", ["visits"], SMALL_FOREST).score(df)
    assert all(row.prediction == row.y for row in scored_df.collect())


def test_supports_more_than_100_classes(spark):
    df = create_local_dataframe(
        spark, [(n, n) for n in range(150)], "visits double, y double"
    )
    assert fit_forest(df, "y", ["visits"], SMALL_FOREST).model.numClasses == 150


def test_supports_single_class(spark):
    df = create_local_dataframe(
        spark, [(n, 4) for n in range(5)], "visits double, y double"
    )
    forest = fit_forest(df, "y", ["visits"], SMALL_FOREST)
    assert {row[2:] for row in forest.score_ranges(df).collect()} == {(4, 4, 4)}
    assert forest.importances() == {"visits": 1}


def test_rejects_empty_training_set(noisy_ads):
    with pytest.raises(ValueError, match="at least one training row"):
        fit_forest(noisy_ads.limit(0), "y", ["visits"])


@pytest.mark.parametrize("classes", [9_998, 10_002])
def test_supports_high_cardinality_labels(spark, classes):
    df = spark.range(classes).selectExpr("double(id % 2) AS visits", "double(id) AS y")
    forest = fit_forest(df, "y", ["visits"], ForestSettings(num_trees=1, max_depth=1))
    assert forest.model.numClasses == classes
    assert forest.score(df).where("prediction % 2 != visits").isEmpty()


@pytest.mark.parametrize(
    ("values", "trained_on"),
    [(50, 50), (50, 12), (9_998, 9_998), (10_002, 10_002), (10_002, 40)],
)
def test_uses_categorical_splits_at_any_cardinality(spark, values, trained_on):
    # The label alternates with the category rank, so a single numeric split cannot separate it.
    columns = ["format_string('S%05d', id) AS state", "double(3 + id % 2) AS y"]
    df = spark.range(values).selectExpr(*columns)
    train_df = (
        CategoryIndex.fit(df, ["state"]).encode(df).where(F.col("state") < trained_on)
    )
    forest = fit_forest(
        train_df, "y", ["state"], ForestSettings(1, max_depth=1, max_bins=32)
    )
    assert forest.model.getMaxBins() == values + 1
    # Both leaves are pure. Out-of-bag categories may fall into either leaf.
    assert {row.expected for row in forest.score_ranges(train_df).collect()} == {3, 4}
    assert "feature 0 in {" in forest.model.toDebugString


def test_tuned_forecast_scans_history_once(spark, messy_dir, tmp_path):
    history = load_table(spark, messy_dir, "paid_history")
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    grid = ForestGrid(
        {1: ("cpa",), 2: ("visits", "state")}, [32], [3], folds=2, metric="r2"
    )
    forecast = forest_forecast(
        history.mapInArrow(count_rows, history.schema), f"{tmp_path}/out", tune=grid
    )
    assert rows_scanned.value == history.count()
    assert forecast.candidates.where("is_best").first().feature_set == 2


def test_forest_does_not_depend_on_row_order_or_partitions(noisy_ads):
    repartitioned_scores, sorted_scores = (
        fit_forest(df, "y", ["visits"], SMALL_FOREST).score_ranges(noisy_ads)
        for df in (noisy_ads.repartition(7), noisy_ads.orderBy(F.desc("y")).coalesce(1))
    )
    assert collect_multiset(repartitioned_scores) == collect_multiset(sorted_scores)


def test_repartition_preserves_duplicates_without_skew(spark):
    df = spark.range(90_000).select(
        F.when(F.col("id") > 60_001, F.col("id") % 999).alias("x")
    )
    repartitioned_df = repartition_deterministically(df, 6)
    assert collect_multiset(repartitioned_df) == collect_multiset(df)
    assert (
        max(collect_multiset(repartitioned_df.select(F.spark_partition_id())).values())
        < 25_000
    )


@pytest.mark.parametrize(
    ("row_count", "depth", "tasks"), [(4_000, 5, 6), (40_000, 5, 6), (4_000, 1, 10)]
)
def test_partition_count_scales_with_rows_only_if_histograms_are_cheap(
    spark, row_count, depth, tasks
):
    df = spark.range(row_count).selectExpr(
        "double(id) AS visits", "double(id % 50) AS y"
    )
    settings = ForestSettings(num_trees=1, max_depth=depth, rows_per_partition=400)
    with training_set(df, "y", [ForestCandidate(("visits",), settings)]) as training:
        partition_sizes = collect_multiset(training.rows.select(F.spark_partition_id()))
    assert (len(partition_sizes), partition_sizes.total()) == (tasks, row_count)


def test_prediction_intervals_match_class_probabilities(noisy_ads):
    forest = fit_forest(noisy_ads, "y", ["visits"], SMALL_FOREST)
    assembled_df = assemble_features(
        forest.score_ranges(noisy_ads.distinct()), ["visits"], "vector"
    )
    for row in assembled_df.collect():
        probabilities = forest.model.predictProbability(row.vector).toArray()
        low, high = (
            forest.counts[np.argmax(probabilities.cumsum() >= p)] for p in (0.1, 0.9)
        )
        assert row.expected == pytest.approx(probabilities @ forest.counts)
        assert (row.low, row.high) == (low, high)


def test_prediction_intervals_cover_most_held_out_labels(spark):
    scored_pdf = forests.forest_class_probabilities(
        spark, sample_dir("sf0.01")
    ).toPandas()
    assert r2(scored_pdf.applications, scored_pdf.expected) > 0.7
    assert scored_pdf.applications.between(scored_pdf.low, scored_pdf.high).mean() > 0.7


def test_visits_has_highest_feature_importance(spark):
    importances = dict(
        forests.forest_feature_importance(spark, sample_dir("sf0.01")).collect()
    )
    assert set(importances) == {
        "cpa",
        "visits",
        "age",
        "num_sources",
        "state",
        "onetcode",
    }
    assert sum(importances.values()) == pytest.approx(1)
    assert max(importances, key=importances.get) == "visits"


def test_default_forest_has_nineteen_trees_of_depth_five(spark, messy_dir):
    trees = forests.fit_random_forest(spark, messy_dir).toPandas()
    assert list(trees.tree_no) == list(range(19))
    assert trees.depth.max() == 5


def test_grid_search_selects_and_refits_on_cpa_and_visits(spark, messy_dir, tmp_path):
    grid = forests.forest_grid_search(spark, messy_dir, f"{tmp_path}/out").toPandas()
    assert len(grid.drop_duplicates(["feature_set", "max_bins"])) == len(grid) == 18
    assert list(grid[grid.is_best].index) == [grid.mean_rmse.idxmin()]
    first_set = grid[grid.feature_set == 1]
    other_sets = grid[grid.feature_set > 1]
    assert first_set.mean_rmse.max() < other_sets.mean_rmse.min()
    assert (
        first_set.mean_rmse.max() < 0.75 * load_ads_with_count_labels(messy_dir).y.std()
    )
    assert list(CountForest.load(spark, f"{tmp_path}/out/model").features) == [
        "cpa",
        "visits",
    ]


def test_tuned_forecast_selects_model_by_mae(spark, messy_dir, tmp_path):
    scored_pdf = forests.tuned_forest_forecast(
        spark, messy_dir, f"{tmp_path}/out"
    ).toPandas()
    forecast = Forecast(spark, f"{tmp_path}/out")
    ads = load_ads_with_count_labels(messy_dir)
    candidates = forecast.candidates.toPandas()
    median = ads[ads.train].y.median()
    assert (len(candidates), len(scored_pdf)) == (18, sum(~ads.train))
    assert (set(scored_pdf.feature_set), set(scored_pdf.cv_mae)) == (
        {1},
        {candidates.mean_mae.min()},
    )
    errors = (
        scored_pdf.applications - scored_pdf.prediction,
        scored_pdf.applications - median,
    )
    assert errors[0].abs().mean() < 0.65 * errors[1].abs().mean()
    assert forecast.report.rmse_passed == (forecast.report.rmse < 4)


@pytest.mark.parametrize(
    ("row_count", "offset"), [(3000, 0), (3000, 10**7), (1, 0), (0, 0)]
)
def test_leaf_aggregated_metrics_match_row_level_metrics(spark, row_count, offset):
    label_expr = f"double({offset} + id div 300 + id % 7 % 2 * 3 + id % 3) AS y"
    ads = spark.range(3000).selectExpr(
        "id / 3 - 99 AS visits", "string(id % 7) AS state", label_expr
    )
    ads = CategoryIndex.fit(ads, ["state"]).encode(ads)
    forest = fit_forest(ads, "y", ["visits", "state"], SMALL_FOREST)
    df = ads.orderBy("visits").limit(row_count)
    assert_same_rows(
        forest.measure(df, "y"), regression_metrics(forest.score(df), "y"), 1e-8
    )


def test_grid_search_scores_each_leaf_combination_once(spark, monkeypatch):
    scored_row_counts = []
    original_score = CountForest.score

    def score_spy(forest, df):
        scored_row_counts.append(df.count())
        return original_score(forest, df)

    monkeypatch.setattr(CountForest, "score", score_spy)
    columns = ["double(id) AS visits", "double(id div 500) AS y", "100 * id AS draw"]
    grid = ForestGrid({1: ("visits",)}, [32], [1], folds=2, metric="mae")
    grid.search(
        spark.range(2000).selectExpr(*columns), "y", ForestSettings(max_depth=1)
    )
    assert scored_row_counts == [2, 2]


def test_size_search_selects_tree_count_with_lowest_rmse(spark, messy_dir, monkeypatch):
    trained_forests = []
    original_train = TrainingSet.train

    def train_spy(*args):
        trained_forests.append(forest := original_train(*args))
        return forest

    monkeypatch.setattr(TrainingSet, "train", train_spy)
    candidates = forests.forest_size_search(spark, messy_dir).toPandas()
    assert list(candidates.num_trees) == [18, 19, 20]
    assert sorted(len(forest.model.trees) for forest in trained_forests[:9]) == sorted(
        [18, 19, 20] * 3
    )
    assert list(candidates[candidates.is_best].index) == [candidates.mean_rmse.idxmin()]
    assert candidates.mean_rmse.between(
        0.1, 0.75 * load_ads_with_count_labels(messy_dir).y.std()
    ).all()


def test_size_search_grows_partitions_up_to_row_limit(spark, monkeypatch):
    partition_stats = set()
    original_train = TrainingSet.train

    def train_spy(training, *args):
        partition_stats.add(
            (training.rows.rdd.getNumPartitions(), training.rows.count())
        )
        return original_train(training, *args)

    monkeypatch.setattr(TrainingSet, "train", train_spy)
    monkeypatch.setattr("jobforecast.models.forest.MAX_GROWN_PARTITION_ROWS", 500)
    columns = ["double(id) AS visits", "double(id div 400) AS y", "100 * id AS draw"]
    grid = ForestGrid({1: ("visits",)}, [32], [2, 3], folds=2)
    grid.search(
        spark.range(4000).selectExpr(*columns),
        "y",
        ForestSettings(rows_per_partition=100),
    )
    assert partition_stats == {(8, 4000)}


def test_model_comparison(spark, data_dir):
    ads = load_ads_with_count_labels(data_dir)
    train, test = ads[ads.train], ads[~ads.train]
    linear_predictions = plain.round_half_up_to_count(
        plain.predict(plain.fit(train, ["cpa", "visits"]), test)
    )
    metrics = {
        row.model: row[1:]
        for row in forests.model_comparison(spark, data_dir).collect()
    }
    for model, prediction in {
        "mean": train.y.mean(),
        "linear": linear_predictions,
    }.items():
        rmse = ((test.y - prediction) ** 2).mean() ** 0.5
        assert metrics[model] == pytest.approx(
            (len(test), rmse, r2(test.y, prediction))
        )
    assert metrics["forest"][0] == len(test)
    assert metrics["forest"][2] > 0.7


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_forest_meets_r2_threshold_at_other_scale_factors(spark, scale):
    scores = forests.model_comparison(spark, sample_dir(scale))
    assert scores.where("model = 'forest'").first().r2 > 0.7
