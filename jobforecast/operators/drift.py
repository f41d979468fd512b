"""Measure feature drift between the training history and current jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobforecast.operators.cleaning import cast_numeric
from jobforecast.operators.ordering import exact_percentile, with_running_totals
from jobforecast.sources.folders import materialize
from jobforecast.sources.tables import create_local_dataframe


def feature_drift(
    history: DataFrame,
    current: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
) -> DataFrame:
    """Compute each feature's population stability index (``psi``) and missing/out-of-range counts.

    Numeric features are binned by the history's exact deciles. Categorical features are binned by
    value, with one shared bin for values not in the history. Missing values get their own bin and
    are counted in ``history_missing`` and ``current_missing``. ``current_outside`` counts unseen
    categories and values outside the historical range. Each non-empty bin is smoothed by adding
    0.5 to both its history and current counts.
    """

    def tag_dataset(df: DataFrame, is_history: bool) -> DataFrame:
        return cast_numeric(df, numeric_cols).select(
            *numeric_cols, *categorical_cols, F.lit(is_history)
        )

    combined = tag_dataset(history, True).union(tag_dataset(current, False))
    combined = materialize(
        combined.toDF(*numeric_cols, *categorical_cols, "is_history")
    )
    numeric_counts = materialize(_count_feature_values(combined, numeric_cols))
    category_counts = _count_feature_values(combined, categorical_cols)
    binned = _assign_decile_bins(numeric_counts).union(_values(category_counts))
    bin_counts = binned.groupBy("feature", "bin").agg(
        *(F.sum(name).alias(name) for name in ("history", "current", "outside"))
    )

    # Both distributions sum to one, so their normalising constants cancel out of the log ratio.
    expected = F.col("history") + 0.5
    actual = F.col("current") + 0.5
    log_ratio = F.log(actual / expected)
    psi = F.sum(actual * log_ratio) / F.sum(actual) - F.sum(
        expected * log_ratio
    ) / F.sum(expected)
    is_missing = F.col("bin").isNull()
    metrics = bin_counts.groupBy("feature").agg(
        F.sum(F.when(is_missing, F.col("history"))).alias("history_missing"),
        F.sum(F.when(is_missing, F.col("current"))).alias("current_missing"),
        F.sum("outside").alias("current_outside"),
        F.greatest(psi, F.lit(0.0)).alias("psi"),
    )
    features = create_local_dataframe(
        history.sparkSession, zip([*numeric_cols, *categorical_cols]), "feature string"
    )
    return features.join(metrics, "feature", "left").fillna(0)


def _count_feature_values(df: DataFrame, features: Sequence[str]) -> DataFrame:
    unpivoted = df.unpivot("is_history", list(features), "feature", "value")
    return unpivoted.groupBy("feature", "value").agg(
        F.count_if("is_history").alias("history"),
        F.count_if(~F.col("is_history")).alias("current"),
    )


def _assign_bins(counts: DataFrame, bin_label: Column, is_outside: Column) -> DataFrame:
    has_value = F.col("value").isNotNull()
    outside_count = F.when(has_value & is_outside, F.col("current")).alias("outside")
    return counts.select(
        "feature",
        F.when(has_value, bin_label).alias("bin"),
        "history",
        "current",
        outside_count,
    )


def _values(counts: DataFrame) -> DataFrame:
    is_unseen = F.col("history") == 0
    return _assign_bins(
        counts,
        F.when(is_unseen, "unseen").otherwise(F.concat(F.lit("="), "value")),
        is_unseen,
    )


def _assign_decile_bins(counts: DataFrame) -> DataFrame:
    history_counts = counts.filter(F.col("value").isNotNull() & (F.col("history") > 0))
    deciles = (
        exact_percentile(percent, "value", "history") for percent in range(10, 100, 10)
    )
    feature_stats = (
        with_running_totals(history_counts, ["feature"], ["value"], ["history"])
        .groupBy("feature")
        .agg(F.array(*deciles), F.min("value"), F.max("value"))
        .toDF("feature", "borders", "low", "high")
    )
    value = F.col("value")
    bin_index = F.size(
        F.filter(F.coalesce("borders", F.array()), lambda edge: edge < value)
    )
    in_range = F.coalesce(value.between(F.col("low"), F.col("high")), F.lit(False))
    joined = counts.join(F.broadcast(feature_stats), "feature", "left")
    return _assign_bins(joined, bin_index.cast("string"), ~in_range)
