"""Filtering, cost attribution and aggregation for ad events.

Jobs use the composite key (``jobid``, ``clientid``) because job IDs are only unique per client.
All string comparisons are exact, and rows are not deduplicated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobforecast.functions.numbers import sum_or_zero

JOB_KEY = ["jobid", "clientid"]

# The cost-per-application pricing channel, and the number of `bestcost` units per currency unit.
CPA_MEDIUM = "CPA"
COST_SCALE = 10_000


def has_jobid() -> Column:
    """Check that ``jobid`` is neither null nor empty. Never evaluates to null."""
    return F.col("jobid").isNotNull() & (F.col("jobid") != "")


def has_job_key() -> Column:
    """Check that both job key columns are populated. Never evaluates to null."""
    return has_jobid() & F.col("clientid").isNotNull()


def filter_events(events: DataFrame, medium: str = CPA_MEDIUM) -> DataFrame:
    """Return events in the given pricing channel that have a job ID."""
    return events.filter(has_jobid() & (F.col("medium") == medium))


def job_events(events: DataFrame, medium: str | None = CPA_MEDIUM) -> DataFrame:
    """Return events with a complete job key, filtered to ``medium`` unless it is ``None``."""
    keyed_events = events.filter(has_job_key())
    return (
        keyed_events
        if medium is None
        else keyed_events.filter(F.col("medium") == medium)
    )


def attributed_cost(medium: str = CPA_MEDIUM) -> Column:
    """Return an event's cost, or zero if it has zero applications or another non-null medium."""
    is_unattributed = (F.col("applicationspaid") == 0) | (F.col("medium") != medium)
    return F.when(is_unattributed, 0).otherwise(F.col("bestcost"))


def cost_per_application(
    cost_units: Column | str = "cost_units", applications: Column | str = "applications"
) -> Column:
    """Return the cost per application in currency units, or null if there are no applications."""
    return F.try_divide(cost_units, applications) / COST_SCALE


def traffic_sum_aggs() -> list[Column]:
    """Return sums of ``visits``, ``applications`` and attributed ``cost_units``, nulls as zero."""
    return [
        sum_or_zero("visitspaid").alias("visits"),
        sum_or_zero("applicationspaid").alias("applications"),
        sum_or_zero(attributed_cost()).alias("cost_units"),
    ]


def with_cost_and_cpa(totals: DataFrame) -> DataFrame:
    """Replace ``cost_units`` with ``cost`` and ``cpa`` in currency units."""
    cost_cols = {
        "cost": F.col("cost_units") / COST_SCALE,
        "cpa": cost_per_application(),
    }
    return totals.withColumns(cost_cols).drop("cost_units")


def priced_jobs(events: DataFrame) -> DataFrame:
    """Return one row per job with non-zero applications and non-zero cost.

    Includes the :func:`traffic_sum_aggs` columns, ``cpa`` and the ``last_event`` timestamp.
    """
    return (
        job_events(events)
        .groupBy(*JOB_KEY)
        .agg(*traffic_sum_aggs(), F.max("timestamp").alias("last_event"))
        .filter((F.col("applications") != 0) & (F.col("cost_units") != 0))
        .withColumn("cpa", cost_per_application())
    )
