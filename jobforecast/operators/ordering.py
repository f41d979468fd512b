"""Running totals, and the exact ranks and quantiles derived from them, for groups of any size.

A window function sorts each group in a single task, which fails on heavily skewed data. This
module range-partitions the rows evenly instead, computes running totals within each partition,
and then offsets them by the totals of the preceding partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobforecast.sources.folders import materialize

_SLICE_KEY = ["_slice", "_group"]


def with_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    weights: Sequence[str],
) -> DataFrame:
    """Add ``<weight>_before`` and ``<weight>_total`` for each non-null weight column.

    The first is the group's exclusive running sum in ``order_by`` order, and the second is the
    group total. The sort key must be unique within a group, so pre-aggregate equal values into
    counts; this also prevents a frequent value from skewing one partition.
    """
    # Range boundaries are sampled. Materialize so that every consumer sees the same partitions.
    ranged_df = df.repartitionByRange(*group_by, *order_by)
    partitioned_df = materialize(ranged_df.withColumn("_slice", F.spark_partition_id()))
    if len(partitioned_df.inputFiles()) == 1:
        return _with_window_running_totals(
            partitioned_df.drop("_slice"), group_by, order_by, weights
        )

    # Wrap the group keys in a struct to make the join null-safe.
    partitioned_df = partitioned_df.withColumn("_group", F.struct(*group_by))
    subtotals_df = partitioned_df.groupBy(*_SLICE_KEY).agg(
        *(F.sum(name).alias(name) for name in weights)
    )
    offsets_df = _with_window_running_totals(
        subtotals_df, ["_group"], ["_slice"], weights
    ).drop(*weights)
    running_totals = {
        f"{name}_before": F.col(f"{name}_before")
        + _exclusive_running_sum(name, _SLICE_KEY, order_by)
        for name in weights
    }
    return (
        partitioned_df.join(offsets_df, _SLICE_KEY)
        .withColumns(running_totals)
        .drop(*_SLICE_KEY)
    )


def _exclusive_running_sum(
    weight: str, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> Column:
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(weight).over(cumulative_window) - F.col(weight)


def _with_window_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    weights: Sequence[str],
) -> DataFrame:
    """Add running totals using window functions. Each group must fit in a single task."""
    running_sums = {
        f"{name}_before": _exclusive_running_sum(name, group_by, order_by)
        for name in weights
    }
    totals = {
        f"{name}_total": F.sum(name).over(Window.partitionBy(*group_by))
        for name in weights
    }
    return df.withColumns(running_sums | totals)


def value_at_rank(rank: Column, value: str, weight: str) -> Column:
    """Return an aggregate for the value at a 1-based ``rank``, given ascending running totals."""
    return F.min(
        F.when(F.col(f"{weight}_before") + F.col(weight) >= rank, F.col(value))
    )


def exact_percentile(percent: int, value: str, weight: str) -> Column:
    """Return an aggregate for the smallest value whose cumulative weight reaches ``percent``."""
    return value_at_rank(F.col(f"{weight}_total") * percent / 100, value, weight)


def exact_median(value: str, weight: str) -> Column:
    """Return an aggregate for the median, averaging the two middle values for an even count."""
    total = F.col(f"{weight}_total")
    return (
        value_at_rank(total / 2, value, weight)
        + value_at_rank((total + 1) / 2, value, weight)
    ) / 2


def top_n_rows(
    df: DataFrame, order_by: Sequence[str], limit: int, *extra_cols: str
) -> DataFrame:
    """Return the first ``limit`` rows by ``order_by``, nulls last, with a 1-based ``row_no``.

    Each task keeps only its local top N rows, which avoids a global sort of the full input.
    """
    sort_exprs = [F.asc_nulls_last(name) for name in order_by]
    top_df = df.select(*order_by, *extra_cols).orderBy(*sort_exprs).limit(limit)
    return top_df.select(
        F.row_number().over(Window.orderBy(*sort_exprs)).alias("row_no"), "*"
    )
