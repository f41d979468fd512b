"""Test tuned and stored models, price estimates and drift against reference implementations."""

import math

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from jobforecast.models.forest import CountForest, ForestSettings, fit_forest
from jobforecast.models.linear import LinearModel
from jobforecast.models.prices import PriceModel
from jobforecast.models.stored import StoredModel
from jobforecast.operators.drift import feature_drift
from jobforecast.plans import extraction, serving, tuning
from jobforecast.sources.tables import MissingColumnError, create_local_dataframe
from jobforecast.workflows.forecasts import Forecast
from tests import brute_force as plain
from tests.support import assert_same_rows, get_executed_plan, sample_dir
from tests.test_glm import fit_reference_glm, means, load_ads_with_positive_labels


def test_stored_models_score_current_jobs(spark, data_dir, tmp_path):
    scored_df = serving.score_stored_models(spark, data_dir, str(tmp_path))
    jobs = extraction.paid_training_table(spark, data_dir).toPandas()
    jobs = jobs.fillna(dict.fromkeys(["cpa", "visits", "age"], 99999.0))
    expected = jobs[["jobid", "clientid", "onetcode", "applications"]].copy()

    ads = plain.history(data_dir, "paid_history")
    for feature_set_id, features in plain.LINEAR_SETS.items():
        model = plain.fit(plain.encode_frequency_ranks(ads)[ads.train], features)
        expected[f"linear_{feature_set_id}"] = plain.predict(
            model, plain.encode_frequency_ranks(jobs, ads)
        )
    with np.errstate(over="ignore"):
        poisson_means = means(
            "log",
            fit_reference_glm(
                "poisson", "log", load_ads_with_positive_labels(data_dir)
            ),
            jobs,
        )
    expected["poisson_mean"] = poisson_means.where(poisson_means <= 1e9)
    forest = CountForest.load(spark, f"{tmp_path}/forest/model")
    inputs = plain.encode_frequency_ranks(
        jobs, ads.query("train and y >= 0 and y % 1 == 0")
    )[forest.features]
    predicted_classes = (
        forest.model.predict(Vectors.dense(row)) for row in inputs.to_numpy()
    )
    expected["forest_class"] = [
        forest.counts[int(class_index)] for class_index in predicted_classes
    ]

    assert_same_rows(scored_df, plain.to_row_tuples(expected), tolerance=1e-6)
    assert expected.forest_class.rank().corr(expected.applications.rank()) > 0.5


@pytest.mark.parametrize("trained_on", [1, 3, 2000])
def test_stored_forest_batch_predictions_match_mllib(spark, tmp_path, trained_on):
    columns = [
        "double(id) AS visits",
        "id % 17 / 4 AS cpa",
        "double(id div 20 + id % 17) AS y",
    ]
    ads_df = spark.range(2000).selectExpr(*columns)
    train_df = ads_df.where(ads_df.visits < trained_on)
    forest = fit_forest(train_df, "y", ["cpa", "visits"], ForestSettings(max_bins=32))
    path = f"{tmp_path}/model"
    for stored_forest in (forest.save(spark, path), CountForest.load(spark, path)):
        assert "ArrowEvalPython" in get_executed_plan(stored_forest.score(ads_df))
        assert_same_rows(stored_forest.score(ads_df), forest.score(ads_df))


def test_stored_model_uses_saved_fill_value_and_requires_feature_columns(
    spark, tmp_path
):
    LinearModel("y", 1.0, {"visits": 2.0}, fill=10.0).save(
        spark, f"{tmp_path}/model.json"
    )
    stored_model = StoredModel.load(spark, str(tmp_path))
    input_df = create_local_dataframe(
        spark, [(" 3 ",), ("n/a",), (None,)], "visits string"
    )
    assert_same_rows(
        stored_model.score(input_df), [(" 3 ", 7.0), ("n/a", 21.0), (None, 21.0)]
    )
    with pytest.raises(MissingColumnError, match="visits"):
        stored_model.score(input_df.toDF("clicks"))


def test_tuning_selects_best_model_per_metric_using_only_training_data(
    spark, data_dir, tmp_path
):
    ads = plain.history(data_dir, "paid_history")
    ads = plain.encode_frequency_ranks(ads, ads[ads.train]).astype(
        {"state": int, "city": int}
    )
    expected = []
    train, test = ads[ads.train], ads[~ads.train]
    for metric, min_or_max in {"rmse": min, "mae": min, "r2": max}.items():
        scores = plain.grid(train, plain.LINEAR_SETS, [0.0], 4, getattr(plain, metric))
        best_params = min_or_max(scores, key=scores.get)
        model = plain.fit(train, plain.LINEAR_SETS[best_params[0]])
        test_output = test[
            ["jobid", "clientid", "y", "cpa", "visits", "age", "state", "city"]
        ]
        rows = plain.to_row_tuples(
            test_output.assign(
                prediction=plain.round_half_up_to_count(plain.predict(model, test))
            )
        )
        expected += [
            (metric, best_params[0], float(scores[best_params]), *row) for row in rows
        ]
    assert_same_rows(
        tuning.tuned_paid_forecast(spark, data_dir, f"{tmp_path}/out"), expected, 1e-8
    )
    report = Forecast(spark, f"{tmp_path}/out/mae").report
    assert (report.r2_passed, report.rmse_passed) == (report.r2 > 0.75, report.rmse < 4)
    assert report.passed == (report.r2_passed and report.rmse_passed)


def test_tuned_spend_model_feature_contributions_match_reference(spark, data_dir):
    ads = plain.encode_frequency_ranks(plain.history(data_dir, "spend_history")).astype(
        {"state": int, "city": int}
    )
    scores = plain.grid(ads, plain.SPEND_SETS, plain.SPEND_PENALTIES, 3)
    feature_set_id, penalty = min(scores, key=scores.get)
    model = plain.fit(ads, plain.SPEND_SETS[feature_set_id], penalty)
    test = ads[~ads.train]
    features = plain.SPEND_SETS[3]
    contributions = {
        f"from_{name}": model.get(name, 0.0) * (test[name] - ads[name].mean())
        for name in features
    }
    expected = test[["jobid", "clientid", "y", *features]].assign(
        baseline=ads.y.mean(),
        **contributions,
        prediction=plain.round_half_up_to_count(plain.predict(model, test)),
    )
    assert_same_rows(
        tuning.explain_spend_predictions(spark, data_dir),
        plain.to_row_tuples(expected),
        1e-7,
    )


def test_price_estimates_beat_mean_baseline_on_held_out_ads(spark):
    estimates = serving.new_ad_cpa_estimate(spark, sample_dir("sf0.01")).toPandas()
    assert (estimates.prediction > 0).all()
    assert math.sqrt(
        ((estimates.prediction - estimates.cpa) ** 2).mean()
    ) < 0.93 * estimates.cpa.std(ddof=0)


def test_price_estimates_match_hand_computed_values(spark):
    schema = "onetcode string, state string, city string, cpa double"
    model = PriceModel.fit(
        create_local_dataframe(spark, [("x", "CA", "", 6), ("x", "TX", "", 2)], schema),
        1,
    )
    new_ads_df = create_local_dataframe(
        spark, [("15", state, None, 0) for state in (" ca", "TX", "NY", None)], schema
    )
    estimates_df = model.score(new_ads_df).select("state", "prediction")
    assert_same_rows(
        estimates_df, [(" ca", 5.0), ("TX", 3.0), ("NY", 4.0), (None, 4.0)]
    )


def test_feature_drift_matches_hand_computed_values(spark):
    def psi(*bin_counts):
        baseline, current = (np.array(bin_counts) + 0.5).T
        baseline = baseline / baseline.sum()
        current = current / current.sum()
        return float(((current - baseline) * np.log(current / baseline)).sum())

    schema = "cpa string, state string"
    history_df = create_local_dataframe(
        spark, [("1", "CA"), ("1", "CA"), ("2", "unseen"), ("NaN", None)], schema
    )
    current_df = create_local_dataframe(
        spark, [("0", "CA"), ("1.5", "ca"), ("3", "NY")], schema
    )
    assert_same_rows(
        feature_drift(history_df, current_df, ["cpa"], ["state"]),
        [
            ("cpa", 1, 0, 2, psi((2, 1), (1, 1), (0, 1), (1, 0))),
            ("state", 1, 0, 2, psi((2, 1), (1, 0), (0, 2), (1, 0))),
        ],
    )
    empty_input_drift_df = feature_drift(
        history_df.limit(0), current_df.limit(0), ["cpa"], ["state"]
    )
    assert_same_rows(
        empty_input_drift_df, [("cpa", 0, 0, 0, 0.0), ("state", 0, 0, 0, 0.0)]
    )
