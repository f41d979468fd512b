"""End-to-end forecast pipelines that parse raw history, fit a model and evaluate its predictions.

Each forecast publishes one directory containing:

- ``predictions``: the test rows with their ``prediction``;
- ``rejected``: the input rows without a valid label, unchanged;
- ``model.json`` or ``model``: the fitted model;
- ``categories``: the index mappings for categorical features, if any;
- ``candidates``: the cross-validation scores, if the model was tuned;
- ``report.json``: the :class:`ForecastReport`.

A failed quality gate is recorded in the report but does not block publishing.
"""

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobforecast.functions.numbers import to_number
from jobforecast.models import presets
from jobforecast.models.forest import ForestSettings, fit_forest
from jobforecast.models.linear import LinearModel, fit_least_squares
from jobforecast.models.metrics import (
    TUNING_METRICS,
    meets_threshold,
    regression_metrics,
)
from jobforecast.models.moments import compute_moments_by_group, compute_moments
from jobforecast.models.tuning import (
    SPEND_GRID,
    ForestGrid,
    LinearCandidate,
    LinearGrid,
)
from jobforecast.operators.cleaning import (
    PAID_COUNT_LABEL,
    PAID_LABEL,
    SPEND_LABEL,
    Label,
    drop_incomplete_rows,
)
from jobforecast.operators.features import ParsedHistory, get_distinct_features
from jobforecast.operators.splits import (
    TEST,
    TRAIN,
    filter_test_rows,
    filter_train_rows,
)
from jobforecast.sources.folders import publishing, read_json, store, write_json
from jobforecast.sources.schemas import LEARNER_FIELDS
from jobforecast.sources.tables import create_local_dataframe
from jobforecast.workflows.exports import read_train_test_csv

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ForecastReport:
    """Evaluation metrics and quality gate results for a forecast.

    ``passed`` is true if R-squared is above ``min_r2`` and RMSE is below ``max_rmse``, if given.
    ``seen_in_training`` flags metrics as optimistic because the model was fit on the test rows.
    """

    row_count: int
    rejected_rows: int
    rmse: float | None
    r2: float | None
    min_r2: float
    passed: bool
    seen_in_training: bool
    max_rmse: float | None = None
    r2_passed: bool | None = None
    rmse_passed: bool | None = None


@dataclass(frozen=True)
class Forecast:
    """A published forecast."""

    spark: SparkSession
    path: str

    @property
    def predictions(self) -> DataFrame:
        """The scored test rows."""
        return self.spark.read.parquet(f"{self.path}/predictions")

    @property
    def rejected(self) -> DataFrame:
        """The input rows rejected for a missing or invalid label."""
        return self.spark.read.parquet(f"{self.path}/rejected")

    @property
    def candidates(self) -> DataFrame:
        """The cross-validation scores used for model selection in a tuned forecast."""
        return self.spark.read.parquet(f"{self.path}/candidates")

    @property
    def report(self) -> ForecastReport:
        """The evaluation metrics and quality gate results."""
        return ForecastReport(**read_json(self.spark, f"{self.path}/report.json"))


def linear_forecast(
    history: DataFrame,
    output: str,
    label: Label = PAID_LABEL,
    features: Sequence[str] = presets.PRICE_AND_TRAFFIC,
    min_r2: float = presets.LINEAR_MIN_R2,
    max_rmse: float | None = None,
    tune: LinearGrid | None = None,
) -> Forecast:
    """Fit least squares on the training set and predict integer counts for the test set.

    With ``tune``, the features and penalty are selected by cross-validation on the training set.
    """
    spark = history.sparkSession
    features = get_distinct_features(tune.feature_sets) if tune else features
    with publishing(spark, output) as staging_dir:
        ads = ParsedHistory.of(history, label, features, rank_on_training=True)
        train_df = filter_train_rows(ads.rows)
        test_df = _select_test_ads(ads)
        if tune:
            scored = _score_with_best_model(
                staging_dir, test_df, tune, tune.search(train_df, label.name)
            )
        else:
            model = fit_least_squares(train_df, label.name, features)
            model.save(spark, f"{staging_dir}/model.json")
            scored = model.score(test_df)
        _write_results(staging_dir, ads, scored, label, min_r2, max_rmse)
    return Forecast(spark, output)


def run_linear_forecast_per_metric(
    history: DataFrame,
    output: str,
    metrics: Sequence[str] = TUNING_METRICS,
    label: Label = PAID_LABEL,
    grid: LinearGrid = LinearGrid(),
    min_r2: float = presets.LINEAR_MIN_R2,
    max_rmse: float | None = presets.MAX_RMSE,
) -> dict[str, Forecast]:
    """Write a tuned :func:`linear_forecast` to each ``<output>/<metric>`` from one grid search."""
    spark = history.sparkSession
    with publishing(spark, output) as staging_dir:
        ads = ParsedHistory.of(
            history,
            label,
            get_distinct_features(grid.feature_sets),
            rank_on_training=True,
        )
        # Search with the most expensive metric so the results can be reused for the others.
        search_grid = replace(grid, metric="mae" if "mae" in metrics else "rmse")
        candidates = search_grid.search(filter_train_rows(ads.rows), label.name)
        for metric in metrics:
            metric_dir, metric_grid = f"{staging_dir}/{metric}", replace(
                grid, metric=metric
            )
            scored = _score_with_best_model(
                metric_dir, _select_test_ads(ads), metric_grid, candidates
            )
            _write_results(metric_dir, ads, scored, label, min_r2, max_rmse)
    return {metric: Forecast(spark, f"{output}/{metric}") for metric in metrics}


def forest_forecast(
    history: DataFrame,
    output: str,
    label: Label = PAID_COUNT_LABEL,
    features: Sequence[str] = presets.PRICE_AND_TRAFFIC,
    min_r2: float = presets.FOREST_MIN_R2,
    max_rmse: float | None = None,
    tune: ForestGrid | None = None,
    settings: ForestSettings | None = None,
) -> Forecast:
    """Fit a random forest on the training set and predict the most probable count per test row.

    With ``tune``, cross-validation on the training set selects the features, bins and tree count.
    """
    spark = history.sparkSession
    features = get_distinct_features(tune.feature_sets) if tune else features
    with publishing(spark, output) as staging_dir:
        ads = ParsedHistory.of(history, label, features, rank_on_training=True)
        train_df, test_df = filter_train_rows(ads.rows), _select_test_ads(ads)
        if tune:
            search = tune.search(train_df, label.name, settings)
            tune.table(spark, search).coalesce(1).write.parquet(
                f"{staging_dir}/candidates"
            )
            forest, (feature_set_id, max_bins, _) = search.forest, search.best
            cv_score = search.scores[search.best][tune.metric]
            test_df = _with_constants(
                test_df,
                feature_set=feature_set_id,
                max_bins=max_bins,
                cv_score=cv_score,
            )
        else:
            forest = fit_forest(train_df, label.name, features, settings)
        saved_model = forest.save(spark, f"{staging_dir}/model")
        _write_results(
            staging_dir, ads, saved_model.score(test_df), label, min_r2, max_rmse
        )
    return Forecast(spark, output)


def tuned_linear_forecast(
    history: DataFrame,
    output: str,
    label: Label = SPEND_LABEL,
    grid: LinearGrid = SPEND_GRID,
    min_r2: float = presets.LINEAR_MIN_R2,
    max_rmse: float | None = None,
    explain: bool = False,
) -> Forecast:
    """Select a ridge model by cross-validation, refit it on all rows and score the test set.

    This maximises the training data, but the test rows leak into training. With ``explain``,
    the output also includes the feature values and their contributions to each prediction.
    """
    spark = history.sparkSession
    features = get_distinct_features(grid.feature_sets)
    with publishing(spark, output) as staging_dir:
        ads = ParsedHistory.of(history, label, features)
        best = _save_best_model(
            spark, staging_dir, grid, grid.search(ads.rows, label.name)
        )
        scored = best.model.score(_select_test_ads(ads))
        if explain:
            scored = _with_contributions(scored, ads.rows, best.model, features)
        else:
            annotated_df = _with_constants(
                scored, feature_set=best.feature_set, penalty=best.penalty
            )
            scored = annotated_df.select(
                *ads.keys, label.name, "feature_set", "penalty", "prediction"
            )
        _write_results(
            staging_dir, ads, scored, label, min_r2, max_rmse, seen_in_training=True
        )
    return Forecast(spark, output)


def presplit_forecast(
    spark: SparkSession, train: str, test: str, output: str
) -> DataFrame:
    """Fit on the headerless CSV in ``train`` and evaluate unrounded predictions on ``test``.

    Return one row of counts, coefficients, ``mse`` and ``r2`` for comparison with an external
    model trained on the same files. Rows with missing or non-numeric values are rejected rather
    than imputed.
    """
    raw_df = read_train_test_csv(spark, train, test, LEARNER_FIELDS)
    with publishing(spark, output) as staging_dir:
        parsed_values = F.array(*(to_number(F.col(name)) for name in LEARNER_FIELDS))
        rejected_count = store(
            raw_df.filter(F.exists(parsed_values, F.isnull)), f"{staging_dir}/rejected"
        ).count()
        moments_by_split = compute_moments_by_group(
            drop_incomplete_rows(raw_df, LEARNER_FIELDS), "side", LEARNER_FIELDS
        )
        model = LinearModel.solve(
            moments_by_split[TRAIN], presets.LEARNER_LABEL, presets.LEARNER_FEATURES
        )
        model.save(spark, f"{staging_dir}/model.json")
    counts = (
        moments_by_split[TRAIN].count,
        moments_by_split[TEST].count,
        rejected_count,
    )
    metrics = (model.mse(moments_by_split[TEST]), model.r2(moments_by_split[TEST]))
    return create_local_dataframe(
        spark,
        [(*counts, model.intercept, *model.coefficients.values(), *metrics)],
        "train_rows long, test_rows long, rejected_rows long, intercept double, "
        "coef_visits_organic double, coef_age double, coef_spend double, mse double, r2 double",
    )


def _select_test_ads(ads: ParsedHistory) -> DataFrame:
    return filter_test_rows(ads.rows).drop("draw", "side")


def _with_constants(rows: DataFrame, **values: float) -> DataFrame:
    return rows.withColumns({name: F.lit(value) for name, value in values.items()})


def _save_best_model(
    spark: SparkSession,
    folder: str,
    grid: LinearGrid,
    candidates: Sequence[LinearCandidate],
) -> LinearCandidate:
    best = grid.best(candidates)
    best.model.save(spark, f"{folder}/model.json")
    grid.table(spark, candidates).coalesce(1).write.parquet(f"{folder}/candidates")
    return best


def _score_with_best_model(
    folder: str,
    rows: DataFrame,
    grid: LinearGrid,
    candidates: Sequence[LinearCandidate],
) -> DataFrame:
    best = _save_best_model(rows.sparkSession, folder, grid, candidates)
    annotated_df = _with_constants(
        rows, feature_set=best.feature_set, cv_score=best.scores[grid.metric]
    )
    return best.model.score(annotated_df)


def _with_contributions(
    scored: DataFrame, train_df: DataFrame, model: LinearModel, features: Sequence[str]
) -> DataFrame:
    """Add ``baseline`` (the mean label) and a ``from_<feature>`` contribution for each feature.

    These columns sum to the raw prediction.
    """
    *means, baseline = compute_moments(train_df, [*features, model.label]).mean.tolist()
    contributions = {
        f"from_{name}": (F.col(name) - mean) * coef if coef else F.lit(0.0)
        for name, mean in zip(features, means, strict=True)
        for coef in [model.coefficients.get(name)]
    }
    return _with_constants(scored, baseline=baseline).withColumns(contributions)


def _write_results(
    folder: str,
    ads: ParsedHistory,
    scored: DataFrame,
    label: Label,
    min_r2: float,
    max_rmse: float | None,
    seen_in_training: bool = False,
) -> None:
    ads.save_dictionaries(folder)
    rejected_rows = store(ads.rejected, f"{folder}/rejected").count()
    write_predictions(
        folder, scored, label.name, min_r2, max_rmse, rejected_rows, seen_in_training
    )


def write_predictions(
    folder: str,
    scored: DataFrame,
    label: str,
    min_r2: float,
    max_rmse: float | None = None,
    rejected_rows: int = 0,
    seen_in_training: bool = False,
) -> None:
    """Write predictions to the forecast directory, evaluate them and write the report."""
    metrics_df = regression_metrics(store(scored, f"{folder}/predictions"), label)
    thresholds = {"r2": min_r2} | ({} if max_rmse is None else {"rmse": max_rmse})
    checks = (
        meets_threshold(metric, threshold).alias(f"{metric}_passed")
        for metric, threshold in thresholds.items()
    )
    results = metrics_df.select("row_count", "rmse", "r2", *checks).first().asDict()
    report = ForecastReport(
        **results,
        rejected_rows=rejected_rows,
        min_r2=min_r2,
        max_rmse=max_rmse,
        passed=all(results[f"{metric}_passed"] for metric in thresholds),
        seen_in_training=seen_in_training,
    )
    write_json(scored.sparkSession, f"{folder}/report.json", asdict(report))
    logger.log(logging.INFO if report.passed else logging.WARNING, "%s", report)
