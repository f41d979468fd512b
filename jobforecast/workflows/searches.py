"""Cross-validated hyperparameter searches over raw job history that refit and save the best model.

Each search returns one row per candidate, with exactly one flagged ``is_best`` by the chosen
metric: ``rmse``, ``mae`` or ``r2``. The output directory holds the best model as a ``StoredModel``.
"""

from collections.abc import Sequence
from itertools import product
from statistics import fmean

from pyspark.sql import DataFrame

from jobforecast.models import presets
from jobforecast.models.glm import (
    FAMILIES,
    LINKS,
    GlmSpec,
    cross_validate_glms,
    fit_glms,
)
from jobforecast.models.metrics import TUNING_METRICS, select_best
from jobforecast.models.tuning import ForestGrid, LinearGrid, build_score_table
from jobforecast.operators.cleaning import PAID_COUNT_LABEL, PAID_LABEL, Label
from jobforecast.operators.features import (
    ParsedHistory,
    get_distinct_features,
    prepare_model_input,
)
from jobforecast.sources.folders import publishing

_GLM_GRID_POINT_SCHEMA = """feature_set int, family string, link string, penalty double, max_iter int,
    fitted_rows long, left_out_rows long"""


def search_linear(
    history_df: DataFrame,
    output_dir: str,
    label: Label = PAID_LABEL,
    grid: LinearGrid = LinearGrid(),
) -> DataFrame:
    """Run a grid search over feature sets and ridge penalties."""
    spark = history_df.sparkSession
    with publishing(spark, output_dir) as staging_dir:
        features = get_distinct_features(grid.feature_sets)
        input_df = prepare_model_input(
            history_df, label, features, dictionaries=f"{staging_dir}/categories"
        )
        candidates = grid.search(input_df, label.name)
        grid.best(candidates).model.save(spark, f"{staging_dir}/model.json")
    return grid.table(spark, candidates)


def search_glms(
    history_df: DataFrame,
    output_dir: str,
    label: Label = PAID_LABEL,
    grid: LinearGrid = LinearGrid(penalties=presets.LINEAR_PENALTIES),
    iteration_limits: Sequence[int] = presets.GLM_ITERATION_LIMITS,
) -> DataFrame:
    """Run a grid search over feature sets, penalties, GLM families, links and iteration limits.

    ``fitted_rows`` counts the rows whose labels are valid for the family, and ``left_out_rows``
    counts those excluded from training. All candidates are scored on the same unfiltered folds.
    Lower iteration limits reuse intermediate results of the same fit, so the search needs only as
    many passes as the highest limit.
    """
    spark = history_df.sparkSession
    specs = {
        (feature_set_id, *params): GlmSpec(
            tuple(grid.feature_sets[feature_set_id]), *params
        )
        for feature_set_id, *params in product(
            grid.feature_sets, FAMILIES, LINKS, grid.penalties
        )
    }
    with publishing(spark, output_dir) as staging_dir:
        features = get_distinct_features(grid.feature_sets)
        input_df = prepare_model_input(
            history_df, label, features, dictionaries=f"{staging_dir}/categories"
        )
        options = {"max_iterations": max(iteration_limits), "newton": False}
        fits = cross_validate_glms(
            input_df, label.name, list(specs.values()), grid.folds, **options
        )
        scores = {}
        for (grid_point, spec), max_iter in product(specs.items(), iteration_limits):
            # Each row is in the training set of every fold except its own.
            fitted_count = sum(fit.row_count for fit in fits[spec]) // (grid.folds - 1)
            excluded_count = sum(fit.left_out for fit in fits[spec]) // (grid.folds - 1)
            scores[*grid_point, max_iter, fitted_count, excluded_count] = {
                metric: fmean(
                    fit.after(max_iter).held_out[metric] for fit in fits[spec]
                )
                for metric in TUNING_METRICS
            }
        *grid_point, max_iter, _, _ = select_best(grid.metric, scores)
        (refit,) = fit_glms(
            input_df,
            label.name,
            [specs[*grid_point]],
            max_iterations=max_iter,
            newton=False,
        )
        refit.final.model.save(spark, f"{staging_dir}/model.json")
    return build_score_table(spark, scores, _GLM_GRID_POINT_SCHEMA, grid.metric)


def search_forests(
    history_df: DataFrame,
    output_dir: str,
    label: Label = PAID_COUNT_LABEL,
    grid: ForestGrid = ForestGrid(),
) -> DataFrame:
    """Run a grid search over feature sets, bin counts and tree counts."""
    spark = history_df.sparkSession
    with publishing(spark, output_dir) as staging_dir:
        parsed_history = ParsedHistory.of(
            history_df, label, get_distinct_features(grid.feature_sets)
        )
        search_result = grid.search(parsed_history.rows, label.name)
        search_result.forest.save(spark, f"{staging_dir}/model")
        parsed_history.save_dictionaries(staging_dir)
    return grid.table(spark, search_result)
