"""Forecast error diagnostics. Every report takes a DataFrame with a ``prediction`` column."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobforecast.models.metrics import regression_metrics
from jobforecast.operators.events import JOB_KEY
from jobforecast.operators.ordering import exact_percentile, with_running_totals
from jobforecast.operators.splits import SEED
from jobforecast.sources.folders import materialize

# Target number of distinct (label, prediction) pairs per block. Each block samples one matrix
# of counts.
CELLS_PER_BLOCK = 2000


def error_by_segment(
    scored: DataFrame, label: str, segment_cols: Sequence[str]
) -> DataFrame:
    """Compute bias and error for each value of the string columns ``segment_cols`` in one pass."""
    segments_df = scored.unpivot(
        [label, "prediction"], list(segment_cols), "column_name", "segment"
    )
    metrics_df = regression_metrics(segments_df, label, "column_name", "segment")
    return metrics_df.select(
        "column_name", "segment", "row_count", "bias", "mae", "rmse"
    )


def calibration(scored: DataFrame, label: str) -> DataFrame:
    """Compute the label's mean and exact 10th and 90th percentiles for each predicted count."""
    prediction = F.col("prediction").try_cast("long").alias("prediction")
    label_counts_df = scored.groupBy(prediction, label).agg(F.count("*").alias("rows"))
    return (
        with_running_totals(label_counts_df, ["prediction"], [label], ["rows"])
        .groupBy("prediction")
        .agg(
            F.sum("rows").alias("row_count"),
            (F.sum(F.col(label) * F.col("rows")) / F.sum("rows")).alias("mean_actual"),
            exact_percentile(10, label, "rows").alias("p10_actual"),
            exact_percentile(90, label, "rows").alias("p90_actual"),
        )
    )


def underperforming_ads(
    scored: DataFrame, label: str, per_client: int = 10
) -> DataFrame:
    """Return each client's most underperforming jobs, ranked by maximum shortfall from prediction.

    Spark applies the limit in every task before the shuffle, so large clients do not cause skew.
    """
    shortfall_window = Window.partitionBy("clientid").orderBy(
        F.desc("shortfall"), "jobid"
    )
    return (
        scored.dropna(subset=JOB_KEY)
        .withColumn("shortfall", F.col("prediction") - F.col(label))
        .groupBy(*JOB_KEY)
        .agg(F.max("shortfall").alias("shortfall"))
        .filter(F.col("shortfall") > 0)
        .select(
            "clientid",
            F.row_number().over(shortfall_window).alias("place"),
            "jobid",
            "shortfall",
        )
        .filter(F.col("place") <= per_client)
    )


def bootstrap_r2(
    scored: DataFrame,
    label: str,
    confidence: float = 0.95,
    num_resamples: int = 2000,
    seed: int = SEED,
) -> DataFrame:
    """Return one row with ``r2`` and its bootstrap confidence bounds ``r2_low`` and ``r2_high``.

    Uses the Poisson bootstrap: each row gets a Poisson(1) weight in each resample, so tasks sample
    independently and all resamples share one pass. Identical rows are sampled together, in blocks
    assigned by hashing their values, which makes the interval independent of the partitioning.
    """
    pair_counts_df = materialize(scored.groupBy(label, "prediction").count().dropna())
    num_blocks = 1 + pair_counts_df.count() // CELLS_PER_BLOCK
    pair_counts_df = pair_counts_df.withColumn(
        "block", F.pmod(F.xxhash64(label, "prediction"), F.lit(num_blocks))
    )

    def compute_resample_sums(block: pa.Table) -> pa.Table:
        sorted_block = block.sort_by(
            [(label, "ascending"), ("prediction", "ascending")]
        )
        y, prediction, counts, block_ids = (
            column.to_numpy() for column in sorted_block.columns
        )
        weights = np.random.default_rng([seed, block_ids[0]]).poisson(
            counts, (num_resamples + 1, len(counts))
        )
        # Resample 0 includes every row exactly once, which gives the R-squared point estimate.
        weights[0] = counts
        sums = np.array([np.ones(len(y)), y, y * y, (prediction - y) ** 2]) @ weights.T
        return pa.table(
            [np.arange(num_resamples + 1), *sums], ["resample", "n", "y", "yy", "error"]
        )

    partial_sums_df = pair_counts_df.groupBy("block").applyInArrow(
        compute_resample_sums,
        "resample long, n double, y double, yy double, error double",
    )
    ss_total = F.sum("yy") - F.try_divide(F.sum("y") ** 2, F.sum("n"))
    r2 = F.when(
        ss_total > 1e-12 * F.sum("yy"), 1 - F.try_divide(F.sum("error"), ss_total)
    )
    is_resampled = F.col("resample") > 0
    resampled_r2 = F.when(is_resampled, F.col("r2"))
    return (
        partial_sums_df.groupBy("resample")
        .agg(r2.alias("r2"))
        .agg(
            F.max(F.when(~is_resampled, F.col("r2"))).alias("r2"),
            F.percentile(resampled_r2, (1 - confidence) / 2).alias("r2_low"),
            F.percentile(resampled_r2, (1 + confidence) / 2).alias("r2_high"),
        )
    )
