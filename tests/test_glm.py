from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import functions as F

from jobforecast.models import glm
from jobforecast.models.glm import (
    FAMILIES,
    LINKS,
    GlmSpec,
    fit_glms,
    warn_if_unconverged,
)
from jobforecast.models.linear import LinearModel
from jobforecast.models.tuning import LinearGrid
from jobforecast.operators.cleaning import Label, drop_incomplete_rows
from jobforecast.operators.features import assemble_features
from jobforecast.plans import families
from jobforecast.sources.folders import read_json
from jobforecast.sources.tables import load_table, create_local_dataframe
from jobforecast.workflows.searches import search_glms
from tests import brute_force as plain
from tests.support import assert_same_rows, sample_dir

BASE_FEATURES = ("cpa", "visits")


def means(link, model, ads):
    return (
        np.exp(plain.predict(model, ads))
        if link == "log"
        else plain.predict(model, ads)
    )


def deviance(family, y, mu):
    if family == "gaussian":
        return ((y - mu) ** 2).sum()
    if (mu <= 0).any():
        return np.inf
    if family == "poisson":
        return 2 * (y * np.log(y / mu) - (y - mu)).sum()
    return 2 * ((y - mu) / mu - np.log(y / mu)).sum()


def fit_reference_glm(family, link, ads):
    """Fit a reference GLM with damped IRLS, starting from the intercept-only model."""
    x = np.column_stack([np.ones(len(ads)), ads[list(BASE_FEATURES)]])
    y = ads.y.to_numpy()
    inverse_link = np.exp if link == "log" else np.asarray
    beta = np.array([np.log(y.mean()) if link == "log" else y.mean(), 0, 0])
    for _ in range(600):
        mu = inverse_link(x @ beta)
        sqrt_variance = np.sqrt(mu ** FAMILIES[family])
        sqrt_weights = (mu if link == "log" else 1) / sqrt_variance
        step = (
            0.2
            * np.linalg.lstsq(x * sqrt_weights[:, None], (y - mu) / sqrt_variance)[0]
        )
        while np.isinf(deviance(family, y, inverse_link(x @ (beta + step)))):
            step /= 2
        beta += step
    return pd.Series(beta, ["intercept", *BASE_FEATURES])


def load_ads_with_positive_labels(data_dir):
    return plain.history(data_dir, "paid_history", complete=BASE_FEATURES).query(
        "y > 0"
    )


def test_iterations_read_blocks_covering_all_rows(spark, monkeypatch):
    block_counts = []
    original_sum_over_rows = glm.sum_over_rows

    def sum_over_rows_spy(design, *args):
        block_counts.append(design.count())
        return original_sum_over_rows(design, *args)

    monkeypatch.setattr(glm, "sum_over_rows", sum_over_rows_spy)
    df = spark.range(25_001).selectExpr(
        "double(id % 9) AS visits", "double(1 + id % 18) AS y"
    )
    (fit,) = fit_glms(df, "y", [GlmSpec(("visits",), "poisson", "log")])
    ads = fit.final.model.score(df, rounded=False).toPandas()
    assert fit.final.deviance == pytest.approx(
        deviance("poisson", ads.y, ads.prediction), 1e-10
    )
    assert fit.converged and max(block_counts) < 25


def test_each_family_minimizes_deviance(spark, data_dir, tmp_path):
    ads = load_ads_with_positive_labels(data_dir)
    expected = []
    for family, link in product(FAMILIES, LINKS):
        model = fit_reference_glm(family, link, ads)
        expected.append(
            (family, link, *model, deviance(family, ads.y, means(link, model, ads)))
        )
    assert_same_rows(
        families.fit_glm_family(spark, data_dir, f"{tmp_path}/out"), expected, 1e-7
    )
    excluded_count = load_table(spark, data_dir, "paid_history").count() - len(ads)
    report = read_json(spark, f"{tmp_path}/out/report.json")
    assert report == {
        "fitted_rows": len(ads),
        "left_out_rows": excluded_count,
        "unconverged": [],
    }


def test_family_comparison(spark, data_dir):
    def compute_fold_rmse(family, link, train, test):
        return np.sqrt(
            (
                (means(link, fit_reference_glm(family, link, train), test) - test.y)
                ** 2
            ).mean()
        )

    folds = plain.folds(load_ads_with_positive_labels(data_dir), 4)
    expected = [
        (
            family,
            link,
            np.mean([compute_fold_rmse(family, link, *fold) for fold in folds]),
        )
        for family, link in product(FAMILIES, LINKS)
    ]
    assert_same_rows(
        families.glm_family_comparison(spark, data_dir), expected, tolerance=1e-7
    )


def test_iteration_limited_and_regularized_fits_match_mllib(spark):
    history = load_table(spark, sample_dir("sf0.001"), "paid_history")
    ads = drop_incomplete_rows(history, ["applications", *BASE_FEATURES]).where(
        "applications > 0"
    )
    assembled_df = assemble_features(ads, BASE_FEATURES, "features")
    specs = [
        GlmSpec(BASE_FEATURES, *settings)
        for settings in product(FAMILIES, LINKS, [0.0, 0.3])
    ]
    fits = fit_glms(ads, "applications", specs, max_iterations=5, newton=False)
    for fit, max_iter in product(fits, [1, 5]):
        spec, actual = fit.spec, fit.after(max_iter).model
        expected = GeneralizedLinearRegression(
            labelCol="applications",
            family=spec.family,
            link=spec.link,
            regParam=spec.penalty,
            maxIter=max_iter,
            tol=1e-12,
        ).fit(assembled_df)
        assert [actual.intercept, *actual.coefficients.values()] == pytest.approx(
            [expected.intercept, *expected.coefficients], rel=1e-6
        ), (spec, max_iter)


@pytest.fixture
def curved_ads():
    """Return ads with quadratic labels, so a linear fit predicts negative values at low visits."""
    visits = np.arange(40.0)
    return pd.DataFrame({"cpa": visits % 7, "visits": visits, "y": 1 + visits**2 // 20})


@pytest.mark.parametrize("family", ["poisson", "gamma"])
def test_fitted_means_are_positive_when_ols_predicts_negative(
    spark, curved_ads, family
):
    assert plain.predict(plain.fit(curved_ads, BASE_FEATURES), curved_ads).min() < 0
    df = spark.createDataFrame(curved_ads)
    (fit,) = fit_glms(df, "y", [GlmSpec(BASE_FEATURES, family, "identity")])
    assert fit.converged
    assert df.agg(F.min(fit.final.model.value())).first()[0] > 0
    reference_means = means(
        "identity", fit_reference_glm(family, "identity", curved_ads), curved_ads
    )
    assert fit.final.deviance == pytest.approx(
        deviance(family, curved_ads.y, reference_means)
    )


def test_unconverged_fit_logs_warning(spark, curved_ads, caplog):
    specs = [GlmSpec(BASE_FEATURES, "gamma", "log")]
    warn_if_unconverged(
        fit_glms(spark.createDataFrame(curved_ads), "y", specs, max_iterations=1)
    )
    assert "did not converge in 1 iterations" in caplog.text


def test_each_family_fits_valid_labels_and_counts_excluded_rows(spark):
    df = create_local_dataframe(
        spark, [(1, y) for y in (-2, 0, 0, 3, 9)], "cpa double, y double"
    )
    expected = {"gaussian": (5, 0, 2.0), "poisson": (4, 1, 3.0), "gamma": (2, 3, 6.0)}
    for fit in fit_glms(
        df, "y", [GlmSpec(("cpa",), *pair) for pair in product(FAMILIES, LINKS)]
    ):
        mean = df.select(fit.final.model.value()).first()[0]
        assert (fit.row_count, fit.left_out, mean) == pytest.approx(
            expected[fit.spec.family]
        )


def test_poisson_fit_with_zero_labels_matches_mllib(spark, curved_ads):
    df = spark.createDataFrame(curved_ads.assign(y=curved_ads.y - 1))
    (fit,) = fit_glms(df, "y", [GlmSpec(BASE_FEATURES, "poisson", "log")])
    estimator = GeneralizedLinearRegression(labelCol="y", family="poisson", tol=1e-12)
    expected = estimator.fit(assemble_features(df, BASE_FEATURES, "features"))
    actual = fit.final.model
    beta = [actual.intercept, *actual.coefficients.values()]
    assert beta == pytest.approx([expected.intercept, *expected.coefficients])
    assert fit.final.deviance == pytest.approx(expected.summary.deviance)


@pytest.mark.parametrize("metric", ["rmse", "mae", "r2"])
def test_search_selects_and_saves_log_link_model_for_exponential_data(
    spark, tmp_path, metric
):
    ads = [(f"J{n}", "C", n / 20, float(np.exp(1 + n / 40))) for n in range(100)]
    history = create_local_dataframe(
        spark, ads, "jobid string, clientid string, spend double, y double"
    )
    grid = LinearGrid({1: ("spend",)}, [0.0, 0.5], metric=metric)
    scores = search_glms(history, f"{tmp_path}/out", Label("y"), grid)
    assert scores.where("is_best").select("link", "penalty").collect() == [("log", 0.0)]
    reloaded = LinearModel.load(spark, f"{tmp_path}/out/model.json")
    assert_same_rows(
        history.select(reloaded.value()), history.select("y"), tolerance=1e-9
    )


def test_grid_covers_all_candidates_and_gaussian_identity_matches_ridge(
    spark, data_dir
):
    grid = families.glm_grid_search(spark, data_dir).toPandas()
    param_columns = ["feature_set", "family", "link", "penalty", "max_iter"]
    assert len(grid.drop_duplicates(param_columns)) == len(grid) == 504
    assert (grid.mean_rmse > 0).all()
    assert list(grid[grid.is_best].mean_rmse) == [grid.mean_rmse.min()]

    ads = plain.encode_frequency_ranks(plain.history(data_dir, "paid_history"))
    ridge_scores = plain.grid(ads, plain.LINEAR_SETS, plain.LINEAR_PENALTIES, 4)
    for row in grid.query("family == 'gaussian' and link == 'identity'").itertuples():
        assert row.mean_rmse == pytest.approx(
            ridge_scores[row.feature_set, row.penalty]
        )


def test_spend_grid_uses_spend_model_feature_sets_penalties_and_folds(spark, messy_dir):
    grid = families.spend_glm_grid_search(spark, messy_dir)
    assert grid.count() == 4 * 3 * 2 * 5 * 3
    ads = plain.encode_frequency_ranks(plain.history(messy_dir, "spend_history"))
    gaussian_df = grid.where(
        "family = 'gaussian' AND link = 'identity' AND max_iter = 1"
    )
    for metric in ("rmse", "mae", "r2"):
        ridge_scores = plain.grid(
            ads, plain.SPEND_SETS, plain.SPEND_PENALTIES, 3, getattr(plain, metric)
        )
        expected = [(*candidate, score) for candidate, score in ridge_scores.items()]
        assert_same_rows(
            gaussian_df.select("feature_set", "penalty", f"mean_{metric}"),
            expected,
            1e-8,
        )

    excluded_counts = {
        "gaussian": 0,
        "poisson": sum(ads.y < 0),
        "gamma": sum(ads.y <= 0),
    }
    expected_counts = [
        (family, len(ads) - count, count) for family, count in excluded_counts.items()
    ]
    assert_same_rows(
        grid.select("family", "fitted_rows", "left_out_rows").distinct(),
        expected_counts,
    )
    assert excluded_counts["gamma"] > excluded_counts["poisson"]
