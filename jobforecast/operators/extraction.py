"""Build per-job training tables from raw ad events and job records.

Both inputs are aggregated before the join. Map-side partial aggregation handles skew, so even a
job with a third of all events reaches the join as one row. The aggregates store sums and counts
rather than means so that incremental jobs can merge them across loads.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobforecast.functions.text import concat_distinct, concat_sorted
from jobforecast.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_SECOND,
    epoch_micros,
    epoch_seconds,
)
from jobforecast.operators.events import (
    COST_SCALE,
    CPA_MEDIUM,
    JOB_KEY,
    attributed_cost,
    cost_per_application,
    has_job_key,
    job_events,
)
from jobforecast.operators.lookups import Lookup, join_lookups

JOB_CODE_KEY = [*JOB_KEY, "onetcode"]
JOB_SOURCE_KEY = [*JOB_KEY, "source"]
MEASURES = ["num_sources", "visits", "applications", "age", "cpa"]
FEATURE_COLUMNS = (
    "source num_sources state onetcode visits applications age cpa".split()
)

# Sums of microseconds overflow a long and lose precision in a double.
MICROS_SUM_TYPE = "decimal(38,0)"


def creation_time_aggs() -> list[Column]:
    """Return ``created_sum`` and ``created_count`` aggregates for an exact mean creation time."""
    micros = epoch_micros(F.col("datecreatedclient"))
    return [
        F.sum(micros.cast(MICROS_SUM_TYPE)).alias("created_sum"),
        F.count("datecreatedclient").alias("created_count"),
    ]


def mean_created() -> Column:
    """Return the mean creation time in epoch seconds from :func:`creation_time_aggs` columns."""
    micros = F.try_divide("created_sum", "created_count").cast("double")
    return micros / MICROS_PER_SECOND


def age_in_days() -> Column:
    """Return fractional days from the mean creation time to ``last_event``. May be negative."""
    last_event = epoch_micros(F.col("last_event")).cast(MICROS_SUM_TYPE)
    age_sum = last_event * F.col("created_count") - F.col("created_sum")
    return F.try_divide(age_sum.cast("double"), "created_count") / MICROS_PER_DAY


def has_valid_cpa() -> Column:
    """Check that ``cpa`` is not null, NaN or zero. Never evaluates to null.

    Negative values are valid because they represent corrections.
    """
    cpa = F.col("cpa")
    return cpa.isNotNull() & ~F.isnan(cpa) & (cpa != 0)


def traffic_rollup_aggs() -> list[Column]:
    """Return aggregates that roll up :func:`extract_event_traffic` rows or existing totals.

    A sum is null if all of its inputs are null.
    """
    sum_cols = ("event_count", "visits", "applications", "cost_units")
    return [
        *(F.sum(c).alias(c) for c in sum_cols),
        F.max("last_event").alias("last_event"),
    ]


def extract_event_traffic(
    events: DataFrame, medium: str | None = CPA_MEDIUM
) -> DataFrame:
    """Select each event's job key, source and traffic metrics for ``medium`` (all if ``None``)."""
    return job_events(events, medium).select(
        *JOB_SOURCE_KEY,
        F.lit(1).alias("event_count"),
        F.col("visitspaid").alias("visits"),
        F.col("applicationspaid").alias("applications"),
        attributed_cost(CPA_MEDIUM if medium is None else medium).alias("cost_units"),
        F.col("timestamp").alias("last_event"),
    )


def aggregate_traffic_by_source(
    events: DataFrame, medium: str | None = CPA_MEDIUM
) -> DataFrame:
    """Aggregate traffic by job and source."""
    return (
        extract_event_traffic(events, medium)
        .groupBy(*JOB_SOURCE_KEY)
        .agg(*traffic_rollup_aggs())
    )


def aggregate_traffic_by_job(
    source_traffic: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Roll up :func:`aggregate_traffic_by_source` by job, with ``sources`` and ``num_sources``."""
    source_aggs = F.collect_list("source").alias("sources"), F.count("source").alias(
        "num_sources"
    )
    return source_traffic.groupBy(*JOB_KEY).agg(
        *source_aggs, *traffic_rollup_aggs(), *extra_aggs
    )


def summarise_traffic(events: DataFrame, medium: str | None = CPA_MEDIUM) -> DataFrame:
    """Aggregate the events for ``medium`` to one row per job.

    Pre-aggregating by source keeps the pass over the events a plain hash aggregation.
    Collecting a set directly from the events forces a sort and takes about twice as long.
    """
    return aggregate_traffic_by_job(aggregate_traffic_by_source(events, medium))


def summarise_records(records: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate by job and occupation code using :func:`creation_time_aggs` and ``extra_aggs``."""
    return records.groupBy(*JOB_CODE_KEY).agg(*creation_time_aggs(), *extra_aggs)


def join_summaries(traffic: DataFrame, records: DataFrame) -> DataFrame:
    """Join a job's full traffic totals to each of its occupation codes and add ``age`` and ``cpa``.

    Rows with an invalid ``cpa`` are not filtered out.
    """
    derived_cols = {"age": age_in_days(), "cpa": cost_per_application()}
    return records.join(traffic, JOB_KEY).withColumns(derived_cols)


def _features(
    events: DataFrame, records: DataFrame, medium: str, *extra_aggs: Column
) -> DataFrame:
    summary = summarise_records(
        records, concat_distinct("state").alias("state"), *extra_aggs
    )
    joined = join_summaries(summarise_traffic(events, medium), summary)
    return joined.filter(has_valid_cpa()).withColumn(
        "source", concat_sorted(F.col("sources"))
    )


def job_dimension(records: DataFrame) -> DataFrame:
    """Return the state list and mean creation time per job and code. Null keys are kept."""
    summary = summarise_records(
        records,
        F.count("*").alias("record_count"),
        concat_distinct("state").alias("state"),
    )
    return summary.select(
        *JOB_CODE_KEY, "record_count", "state", mean_created().alias("created")
    )


def enrich_events(
    events: DataFrame, records: DataFrame, medium: str | None = None
) -> DataFrame:
    """Join events to the job dimension, producing one row per event and occupation code.

    Adds the code's ``state`` list, plus ``created`` and ``event_time`` in epoch seconds. Events
    without a job record are dropped. Skewed job keys are spread across multiple tasks.
    """
    job_dim = job_dimension(records.filter(has_job_key())).drop("record_count")
    facts = job_events(events, medium).withColumn(
        "event_time", epoch_seconds(F.col("timestamp"))
    )
    return join_lookups(facts, Lookup.of(job_dim, JOB_KEY), how="inner")


def job_features(
    events: DataFrame,
    records: DataFrame,
    medium: str = CPA_MEDIUM,
    keep_keys: bool = False,
) -> DataFrame:
    """Return one row per job and occupation code that has a record, events and a valid ``cpa``.

    Job totals are repeated for each code, so summing the result counts a job once per code.
    """
    keys = JOB_KEY if keep_keys else []
    return _features(events, records, medium).select(*keys, *FEATURE_COLUMNS)


def paid_training_table(events: DataFrame, records: DataFrame) -> DataFrame:
    """Build the training table for paid-traffic models: job features plus the job key and city."""
    features = _features(events, records, CPA_MEDIUM, F.min("city").alias("city"))
    return features.select(*JOB_CODE_KEY, *MEASURES, "source", "state", "city")


def spend_training_table(events: DataFrame, records: DataFrame) -> DataFrame:
    """Aggregate spend and traffic across all pricing channels for each job that has a record.

    If a job has multiple codes, states or cities, the first in code point order is used.
    """
    categorical_cols = ["onetcode", "state", "city"]
    traffic = (
        events.filter(has_job_key())
        .groupBy(*JOB_KEY)
        .agg(
            F.sum("applicationspaid").alias("applicationspaid"),
            (F.sum("bestcost") / COST_SCALE).alias("spend"),
            F.sum("visitsorganic").alias("visitsorganic"),
            F.max("timestamp").alias("last_event"),
        )
    )
    jobs = records.groupBy(*JOB_KEY).agg(
        *creation_time_aggs(), *(F.min(c).alias(c) for c in categorical_cols)
    )
    return traffic.join(jobs, JOB_KEY).select(
        *JOB_KEY,
        "applicationspaid",
        "spend",
        "visitsorganic",
        age_in_days().alias("age"),
        *categorical_cols,
    )
