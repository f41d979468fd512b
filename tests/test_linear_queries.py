"""Verify linear model queries against brute-force reference fits."""

from collections import Counter
from functools import partial

import pandas as pd
import pytest

from jobforecast.models.linear import LinearModel
from jobforecast.operators.categories import CategoryIndex
from jobforecast.operators.cleaning import clean_paid_history
from jobforecast.plans import files, linear, streams, tuning
from jobforecast.sources.tables import load_table
from jobforecast.workflows.forecasts import Forecast
from tests import brute_force as plain
from tests.brute_force import LINEAR_PENALTIES, LINEAR_SETS, SPEND_PENALTIES, SPEND_SETS
from tests.support import assert_same_rows

assert_close_rows = partial(assert_same_rows, tolerance=1e-8)
BASE_FEATURES = ["cpa", "visits"]
LEARNER_FEATURES = ["visits_organic", "age", "spend"]


@pytest.fixture
def paid(data_dir):
    return plain.encode_frequency_ranks(plain.history(data_dir, "paid_history"))


@pytest.fixture
def spend(data_dir):
    return plain.encode_frequency_ranks(plain.history(data_dir, "spend_history"))


def assert_stored_model(spark, path, expected):
    model = LinearModel.load(spark, str(path))
    terms = {"intercept": model.intercept, **model.coefficients}
    assert terms == pytest.approx(expected.to_dict(), rel=1e-8)


def test_fit_linear_saves_models_that_can_be_reloaded_for_scoring(
    spark, data_dir, paid, tmp_path
):
    models = {
        set_id: plain.fit(paid[paid.train], features)
        for set_id, features in LINEAR_SETS.items()
    }
    expected = [
        (set_id, *term) for set_id, model in models.items() for term in model.items()
    ]
    assert_close_rows(linear.fit_linear(spark, data_dir, f"{tmp_path}/out"), expected)

    ads = clean_paid_history(load_table(spark, data_dir, "paid_history"))
    encoded_df = CategoryIndex.load(spark, f"{tmp_path}/out/categories").encode(ads)
    model = LinearModel.load(spark, f"{tmp_path}/out/feature_set_3.json")
    assert_close_rows(
        encoded_df.select(model.value()), zip(plain.predict(models[3], paid))
    )


def test_spend_linear_forecast_ranks_categories_on_training_rows(spark, data_dir):
    raw = plain.history(data_dir, "spend_history")
    ads = plain.encode_frequency_ranks(raw, learn_from=raw[raw.train])
    features = SPEND_SETS[3]
    test = ads[~ads.train][["jobid", "clientid", "y", *features]]
    predictions = plain.round_half_up_to_count(
        plain.predict(plain.fit(ads[ads.train], features), test)
    )
    expected = test.astype({"state": int, "city": int}).assign(prediction=predictions)
    assert_close_rows(
        linear.spend_linear_forecast(spark, data_dir), plain.to_row_tuples(expected)
    )


def test_fit_ridge(spark, data_dir, paid):
    models = {
        penalty: plain.fit(paid[paid.train], BASE_FEATURES, penalty)
        for penalty in LINEAR_PENALTIES
    }
    expected = [
        (p, *model, plain.rmse(model, paid[~paid.train])) for p, model in models.items()
    ]
    assert_close_rows(linear.fit_ridge(spark, data_dir), expected)


def test_compare_feature_sets_refits_best_model(spark, data_dir, paid, tmp_path):
    scores = plain.grid(paid, LINEAR_SETS, [0.0], 4)
    best = min(scores, key=scores.get)
    expected = [
        (candidate[0], rmse, candidate == best) for candidate, rmse in scores.items()
    ]
    assert_close_rows(
        tuning.compare_feature_sets(spark, data_dir, f"{tmp_path}/out"), expected
    )
    assert_stored_model(
        spark, tmp_path / "out/model.json", plain.fit(paid, LINEAR_SETS[best[0]])
    )


@pytest.mark.parametrize("metric", ["r2", "rmse"])
def test_select_best_model(spark, data_dir, paid, tmp_path, metric):
    r2 = plain.grid(paid, LINEAR_SETS, LINEAR_PENALTIES, 4, plain.r2)
    rmse = plain.grid(paid, LINEAR_SETS, LINEAR_PENALTIES, 4)
    set_id, penalty = max(r2, key=r2.get) if metric == "r2" else min(rmse, key=rmse.get)
    actual = tuning.select_best_model(spark, data_dir, f"{tmp_path}/out", metric)
    assert_close_rows(actual, [(set_id, penalty, r2[set_id, penalty])])
    refit_model = plain.fit(paid, LINEAR_SETS[set_id], penalty)
    assert_stored_model(spark, tmp_path / "out/model.json", refit_model)


def test_cross_validate(spark, data_dir, spend):
    expected = []
    for fold, (train, validation) in enumerate(plain.folds(spend, 3)):
        model = plain.fit(train, SPEND_SETS[3])
        mae = (plain.predict(model, validation) - validation.y).abs().mean()
        metrics = (plain.rmse(model, validation), mae, plain.r2(model, validation))
        expected.append((fold, len(train), len(validation), *metrics))
    assert_close_rows(tuning.cross_validate(spark, data_dir), expected)


def test_grid_search(spark, data_dir, spend):
    scores = plain.grid(spend, SPEND_SETS, SPEND_PENALTIES, 3)
    expected = [(*candidate, rmse) for candidate, rmse in scores.items()]
    assert_close_rows(tuning.grid_search(spark, data_dir), expected)


def test_tuned_linear_forecast_reports_test_set_leakage(
    spark, data_dir, spend, tmp_path
):
    scores = plain.grid(spend, SPEND_SETS, SPEND_PENALTIES, 3)
    set_id, penalty = min(scores, key=scores.get)
    test = spend[~spend.train]
    predictions = plain.round_half_up_to_count(
        plain.predict(plain.fit(spend, SPEND_SETS[set_id], penalty), test)
    )
    expected = test[["jobid", "clientid", "y"]].assign(
        n=set_id, p=penalty, prediction=predictions
    )
    actual = tuning.tuned_linear_forecast(spark, data_dir, f"{tmp_path}/out")
    assert_close_rows(actual, plain.to_row_tuples(expected))

    report = Forecast(spark, f"{tmp_path}/out").report
    assert report.seen_in_training
    assert report.rmse == pytest.approx(((predictions - test.y) ** 2).mean() ** 0.5)
    assert report.rejected_rows == load_table(
        spark, data_dir, "spend_history"
    ).count() - len(spend)


def test_tuned_linear_holdout(spark, data_dir):
    raw = plain.history(data_dir, "spend_history")
    ads = plain.encode_frequency_ranks(raw, learn_from=raw[raw.train])
    scores = plain.grid(ads[ads.train], SPEND_SETS, SPEND_PENALTIES, 3)
    set_id, penalty = min(scores, key=scores.get)
    model = plain.fit(ads[ads.train], SPEND_SETS[set_id], penalty)
    expected = (
        set_id,
        penalty,
        scores[set_id, penalty],
        plain.rmse(model, ads[~ads.train]),
    )
    assert_close_rows(tuning.tuned_linear_holdout(spark, data_dir), [expected])


def test_location_gain_test(spark, data_dir):
    ads = plain.encode_frequency_ranks(
        plain.history(data_dir, "paid_history", complete=BASE_FEATURES)
    )
    test = ads[~ads.train]
    base_sq_errors, state_sq_errors = (
        (plain.predict(plain.fit(ads[ads.train], features), test) - test.y) ** 2
        for features in (BASE_FEATURES, [*BASE_FEATURES, "state"])
    )
    gain = base_sq_errors - state_sq_errors
    expected = (
        len(test),
        gain.mean(),
        gain.sem(),
        bool(gain.mean() > 1.96 * gain.sem()),
    )
    assert_close_rows(linear.location_gain_test(spark, data_dir), [expected])


def _evaluate_reference_token_models(data_dir):
    ads = plain.history(data_dir, "paid_history", complete=BASE_FEATURES)
    tokens = ads.source.map(
        lambda text: Counter(filter(None, (text or "").lower().split(", ")))
    )
    vocabulary = sorted(set().union(*tokens[ads.train]))
    token_counts = pd.DataFrame(
        {f"token {t}": [row[t] for row in tokens] for t in vocabulary}, ads.index
    )
    ads = ads.join(token_counts)
    return [
        (
            name,
            len(features),
            plain.rmse(plain.fit(ads[ads.train], features, 0.3), ads[~ads.train]),
        )
        for name, features in (
            ("base", BASE_FEATURES),
            ("with_sources", [*BASE_FEATURES, *token_counts]),
        )
    ]


def test_source_token_model(spark, data_dir):
    assert_close_rows(
        linear.source_token_model(spark, data_dir),
        _evaluate_reference_token_models(data_dir),
    )


def test_source_token_model_with_vocabulary_too_large_to_broadcast(
    spark, messy_dir, as_if_large
):
    assert_close_rows(
        linear.source_token_model(spark, messy_dir),
        _evaluate_reference_token_models(messy_dir),
    )


def test_presplit_forecast(spark, data_dir, tmp_path):
    splits = [
        plain.read_learner_rows(data_dir, name)
        for name in ("presplit_train", "presplit_test")
    ]
    train, test = (split.dropna() for split in splits)
    rejected_count = sum(map(len, splits)) - len(train) - len(test)
    model = plain.fit(train, LEARNER_FEATURES)
    metrics = (plain.rmse(model, test) ** 2, plain.r2(model, test))
    actual = files.presplit_forecast(spark, data_dir, f"{tmp_path}/out")
    assert_close_rows(
        actual, [(len(train), len(test), rejected_count, *model, *metrics)]
    )
    assert spark.read.parquet(f"{tmp_path}/out/rejected").count() == rejected_count


def test_stream_score_ads(spark, data_dir):
    model = plain.fit(
        plain.read_learner_rows(data_dir, "presplit_train").dropna(), LEARNER_FEATURES
    )
    ads = plain.read_learner_rows(data_dir, "presplit_test")
    expected = ads.assign(
        prediction=plain.round_half_up_to_count(plain.predict(model, ads))
    )
    assert_close_rows(
        streams.stream_score_ads(spark, data_dir), plain.to_row_tuples(expected)
    )


def test_stream_linear_refit(spark, data_dir):
    features = ["spend", "visitsorganic", "age"]
    ads = plain.history(data_dir, "spend_history", complete=features)
    model = plain.fit(ads, features)
    expected = (len(ads), *model, plain.rmse(model, ads))
    assert_close_rows(streams.stream_linear_refit(spark, data_dir), [expected])
