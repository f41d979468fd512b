"""Queries that fit Gaussian, Poisson and gamma GLMs with identity and log links.

Gamma models require positive labels, so the six untuned fits and their comparison use only ads
with applications. In the grid searches, each family is trained on all the labels it supports.
"""

from itertools import product
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobforecast.models import presets
from jobforecast.models.glm import (
    FAMILIES,
    LINKS,
    GlmSpec,
    cross_validate_glms,
    fit_glms,
    warn_if_unconverged,
)
from jobforecast.models.presets import PRICE_AND_TRAFFIC
from jobforecast.models.tuning import SPEND_GRID
from jobforecast.operators.cleaning import PAID_LABEL, SPEND_LABEL, drop_incomplete_rows
from jobforecast.operators.splits import with_split
from jobforecast.sources.folders import new_folder_path, publishing, write_json
from jobforecast.sources.tables import load_table, create_local_dataframe
from jobforecast.workflows.searches import search_glms

LABEL = PAID_LABEL.name
EVERY_FAMILY = [GlmSpec(PRICE_AND_TRAFFIC, *pair) for pair in product(FAMILIES, LINKS)]


def _load_ads_with_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    history = load_table(spark, data_dir, "paid_history")
    return drop_incomplete_rows(history, [LABEL, *PRICE_AND_TRAFFIC]).filter(
        F.col(LABEL) > 0
    )


def fit_glm_family(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a GLM to convergence for each family and link, and return coefficients and deviance.

    Each model is saved as ``<family>_<link>.json``. ``report.json`` counts the rows excluded for
    lacking a positive label or a feature value, and lists any fits that did not converge.
    """
    with publishing(
        spark, output or new_folder_path(spark, "glm_family")
    ) as staging_dir:
        fits = fit_glms(
            _load_ads_with_applications(spark, data_dir), LABEL, EVERY_FAMILY
        )
        warn_if_unconverged(fits)
        fits_by_name = {f"{fit.spec.family}_{fit.spec.link}": fit for fit in fits}
        for name, fit in fits_by_name.items():
            fit.final.model.save(spark, f"{staging_dir}/{name}.json")
        total_row_count = load_table(spark, data_dir, "paid_history").count()
        report = {
            "fitted_rows": fits[0].row_count,
            "left_out_rows": total_row_count - fits[0].row_count,
            "unconverged": [
                name for name, fit in fits_by_name.items() if not fit.converged
            ],
        }
        write_json(spark, f"{staging_dir}/report.json", report)
    model_rows = []
    for fit in fits:
        coefficients = (
            fit.final.model.intercept,
            *fit.final.model.coefficients.values(),
        )
        model_rows.append(
            (fit.spec.family, fit.spec.link, *coefficients, fit.final.deviance)
        )
    return create_local_dataframe(
        spark,
        model_rows,
        "family string, link string, intercept double, coef_cpa double, coef_visits double, "
        "deviance double",
    )


def glm_family_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-validated RMSE for each GLM family and link, fitted to convergence."""
    ads = with_split(_load_ads_with_applications(spark, data_dir))
    scores = []
    for spec, fits in cross_validate_glms(
        ads, LABEL, EVERY_FAMILY, presets.LINEAR_FOLDS
    ).items():
        warn_if_unconverged(fits)
        scores.append(
            (spec.family, spec.link, fmean(fit.final.held_out["rmse"] for fit in fits))
        )
    return create_local_dataframe(
        spark, scores, "family string, link string, mean_rmse double"
    )


def glm_grid_search(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return cross-validation scores by feature set, family, link, penalty and iteration limit."""
    history = load_table(spark, data_dir, "paid_history")
    return search_glms(history, output or new_folder_path(spark, "glm_grid_search"))


def spend_glm_grid_search(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Grid search the spend model's feature set, penalty, family, link and iteration limit."""
    history = load_table(spark, data_dir, "spend_history")
    output_dir = output or new_folder_path(spark, "spend_glm_grid_search")
    return search_glms(history, output_dir, SPEND_LABEL, SPEND_GRID)
