import numpy as np
import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import functions as F

from jobforecast.models.linear import LinearModel, fit_least_squares, fit_per_group
from jobforecast.models.metrics import evaluate_quality_gate, regression_metrics
from jobforecast.models.moments import (
    compute_moments_by_group,
    compute_moments,
    merge_moments,
)
from jobforecast.models.tuning import LinearGrid, cross_validate
from jobforecast.operators.cleaning import PAID_LABEL
from jobforecast.operators.features import assemble_features, prepare_model_input
from jobforecast.operators.splits import fold
from jobforecast.sources.tables import load_table, create_local_dataframe
from tests.support import assert_same_rows, collect_tuples

FEATURES = ("cpa", "visits", "age")
LABEL = PAID_LABEL.name


@pytest.fixture(scope="module")
def ads(spark, messy_dir):
    return prepare_model_input(
        load_table(spark, messy_dir, "paid_history"), PAID_LABEL, FEATURES
    )


def create_points_df(spark, rows):
    return create_local_dataframe(spark, rows, "a double, b double, y double")


@pytest.mark.parametrize("penalty", [0.0, 0.3, 0.9])
def test_fit_matches_mllib(ads, penalty):
    estimator = GeneralizedLinearRegression(labelCol=LABEL, regParam=penalty)
    expected = estimator.fit(assemble_features(ads, FEATURES, "features"))
    model = fit_least_squares(ads, LABEL, FEATURES, penalty)
    assert model.intercept == pytest.approx(expected.intercept, rel=1e-9)
    assert list(model.coefficients.values()) == pytest.approx(
        list(expected.coefficients), rel=1e-9
    )


def test_grid_search_matches_mllib_cross_validator(ads):
    estimator = GeneralizedLinearRegression(labelCol=LABEL)
    validator = CrossValidator(
        estimator=estimator,
        estimatorParamMaps=ParamGridBuilder()
        .addGrid(estimator.regParam, [0.0, 0.5])
        .build(),
        evaluator=RegressionEvaluator(labelCol=LABEL),
        foldCol="fold",
    )
    assembled_df = assemble_features(ads, FEATURES, "features")
    expected = validator.fit(assembled_df.withColumn("fold", fold(3)))
    candidates = LinearGrid({1: FEATURES}, [0.0, 0.5], 3).search(ads, LABEL)
    assert [c.scores["rmse"] for c in candidates] == pytest.approx(
        expected.avgMetrics, rel=1e-9
    )


def test_empty_fold_is_reported_with_null_metrics(ads):
    df = ads.filter(fold(3) != 1)
    fold_metrics = cross_validate(df, LABEL, FEATURES, 3)
    assert_same_rows(
        fold_metrics.filter("fold = 1"), [(1, df.count(), 0, None, None, None)]
    )


def test_grid_search_breaks_ties_by_lowest_feature_set_id(ads):
    df = ads.withColumn("flat", F.lit(0.1))
    for metric in ("rmse", "mae", "r2"):
        grid = LinearGrid(
            {2: ("visits",), 1: ("visits", "flat")}, folds=3, metric=metric
        )
        assert grid.best(grid.search(df, LABEL)).feature_set == 1


def test_merged_group_moments_match_global_moments(ads):
    expected = compute_moments(ads, FEATURES)
    merged = merge_moments(
        compute_moments_by_group(ads, "clientid", FEATURES).values(), FEATURES
    )
    assert merged.count == expected.count
    np.testing.assert_allclose(merged.mean, expected.mean)
    np.testing.assert_allclose(merged.covariance, expected.covariance)


def test_fit_is_numerically_stable_with_large_feature_offset(spark):
    df = create_points_df(spark, [(1e9 + n, n % 3, 2 * n - n % 3) for n in range(50)])
    model = fit_least_squares(df, "y", ["a", "b"])
    assert model.unique
    assert model.coefficients == pytest.approx({"a": 2, "b": -1}, rel=1e-6)


def test_constant_feature_has_zero_coefficient(spark):
    model = fit_least_squares(
        create_points_df(spark, [(n, 0.1, 3 * n + 1) for n in range(21)]), "y", "ab"
    )
    assert (model.intercept, model.coefficients["a"]) == pytest.approx((1, 3))
    assert model.coefficients["b"] == 0
    assert not model.unique


def test_predicts_correctly_with_collinear_features(spark):
    df = create_points_df(spark, [(n, 0.3 * n, 4 * n) for n in range(9)])
    model = fit_least_squares(df, "y", ["a", "b"])
    assert not model.unique
    assert all(row.prediction == row.y for row in model.score(df).collect())


def test_model_fit_on_empty_input_predicts_null_after_reload(spark, tmp_path):
    fit_least_squares(create_points_df(spark, []), "y", ["a"]).save(
        spark, f"{tmp_path}/model.json"
    )
    model = LinearModel.load(spark, f"{tmp_path}/model.json")
    assert model.score(create_points_df(spark, [(1, 2, 3)])).first().prediction is None


def test_predicts_null_when_squared_features_overflow(spark):
    df = create_points_df(spark, [(1e200, 0.0, 1.0), (1.0, 0.0, 2.0), (2.0, 0.0, 3.0)])
    assert fit_least_squares(df, "y", ["a"]).score(df).first().prediction is None


def test_per_group_fits_are_null_without_unique_solution(spark):
    rows = [("exact", n, n * n, 1 + 2 * n + 3 * n * n) for n in range(5)]
    rows += [("constant", 0.1, n, n) for n in range(5)]
    rows += [("collinear", n, 0.7 * n + 1, n) for n in range(5)]
    rows += [("few", n, n * n, n) for n in range(4)]
    df = create_local_dataframe(
        spark, rows, "client string, a double, b double, y double"
    )
    fits = {
        row[0]: row[1:]
        for row in collect_tuples(fit_per_group(df, "client", "y", ("a", "b"), 5))
    }
    assert fits.pop("exact") == pytest.approx((5, 1, 2, 3, 0), abs=1e-5)
    assert fits == dict.fromkeys(["constant", "collinear"], (5, None, None, None, None))


def create_predictions_df(spark, rows):
    return create_local_dataframe(spark, rows, "y double, prediction double")


def test_metrics_match_hand_computed_values(spark):
    metrics = regression_metrics(
        create_predictions_df(spark, [(1, 1), (2, 2), (3, 3), (4, 6)]), "y"
    )
    assert_same_rows(metrics, [(4, 1.0, 1.0, 0.5, 0.2, 0.5)])


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([(0, 1), (20, 19)], [("r2", 0.99, 0.75, True), ("rmse", 1.0, 4.0, True)]),
        ([(0, 4), (16, 12)], [("r2", 0.75, 0.75, False), ("rmse", 4.0, 4.0, False)]),
        ([(0.1, 0.1)] * 21, [("r2", None, 0.75, False), ("rmse", 0.0, 4.0, True)]),
        ([], [("r2", None, 0.75, False), ("rmse", None, 4.0, False)]),
    ],
    ids=["good", "on the bounds", "constant label", "no rows"],
)
def test_quality_gate(spark, rows, expected):
    assert_same_rows(
        evaluate_quality_gate(
            create_predictions_df(spark, rows), "y", {"r2": 0.75, "rmse": 4}
        ),
        expected,
    )
