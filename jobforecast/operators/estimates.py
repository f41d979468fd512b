"""Single-pass approximate aggregations using mergeable sketches of bounded size per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobforecast.functions.times import month_start
from jobforecast.operators.events import (
    JOB_KEY,
    cost_per_application,
    filter_events,
    job_events,
)

# 2^14 HyperLogLog registers have a standard error of about 0.8%.
HLL_LOG2_REGISTERS = 14

# Accuracy for percentile_approx: the relative rank error within a group is at most 1 / accuracy.
PRICE_ACCURACY = 500
BIN_EDGE_ACCURACY = 2500


def estimate_jobs_per_source(events: DataFrame) -> DataFrame:
    """Estimate distinct jobs by source and month. Per-source totals have a null ``month_start``."""
    monthly_sketches = (
        job_events(events)
        .filter(F.col("timestamp").isNotNull())
        .groupBy("source", month_start(F.col("timestamp")).alias("month_start"))
        .agg(
            F.count("*").alias("event_count"),
            F.hll_sketch_agg(F.xxhash64(*JOB_KEY), HLL_LOG2_REGISTERS).alias("jobs"),
        )
    )
    group_cols = ["source", "month_start"]
    return monthly_sketches.groupingSets([group_cols, ["source"]], *group_cols).agg(
        F.sum("event_count").alias("event_count"),
        F.hll_sketch_estimate(F.hll_union_agg("jobs")).alias("job_estimate"),
    )


def _approx_quantiles(
    df: DataFrame, group_col: str, probabilities: list[float], accuracy: int
) -> DataFrame:
    """Return one row per group and probability, with its 0-based ``position`` and ``value``."""
    quantiles = df.groupBy(group_col).agg(
        F.count("value").alias("value_count"),
        F.percentile_approx("value", probabilities, accuracy).alias("values"),
    )
    return quantiles.select(
        group_col, "value_count", F.posexplode("values").alias("position", "value")
    )


def estimate_cpa_quantiles(
    events: DataFrame, percentiles: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Estimate cost-per-application percentiles by source, over events with applications."""
    prices = (
        filter_events(events)
        .filter((F.col("applicationspaid") > 0) & F.col("bestcost").isNotNull())
        .select(
            "source",
            cost_per_application("bestcost", "applicationspaid").alias("value"),
        )
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    return _approx_quantiles(prices, "source", probabilities, PRICE_ACCURACY).select(
        "source",
        F.lit(list(percentiles))[F.col("position")].alias("pct"),
        F.col("value_count").alias("event_count"),
        F.col("value").alias("price"),
    )


def estimate_bin_edges(ads: DataFrame, features: Sequence[str], bins: int) -> DataFrame:
    """Estimate the ``bins - 1`` edges for equal-frequency binning of each numeric feature."""
    unpivoted = ads.unpivot([], list(features), "feature", "value")
    probabilities = [i / bins for i in range(1, bins)]
    return _approx_quantiles(
        unpivoted, "feature", probabilities, BIN_EDGE_ACCURACY
    ).select(
        "feature",
        (F.col("position") + 1).alias("border_no"),
        "value_count",
        F.col("value").alias("border"),
    )
