"""Data quality audits for feature extraction: dropped events, unmatched jobs and overcounting."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobforecast.functions.numbers import sum_or_zero
from jobforecast.operators.events import (
    CPA_MEDIUM,
    JOB_KEY,
    attributed_cost,
    has_jobid,
    has_job_key,
    priced_jobs,
)
from jobforecast.operators.extraction import JOB_CODE_KEY
from jobforecast.operators.lookups import Lookup, join_lookups
from jobforecast.sources.folders import materialize

KEPT = "kept"


@dataclass(frozen=True)
class ExtractionAudit:
    """Totals by client and outcome, plus the dropped events tagged with their ``outcome``."""

    summary: DataFrame
    lost_events: DataFrame


def audit_extraction(events: DataFrame, records: DataFrame) -> ExtractionAudit:
    """Classify each event by the first reason extraction drops it, or as ``kept``.

    ``no_jobid`` and ``other_medium`` are event-level checks. ``no_job_record``,
    ``no_applications`` and ``no_cost`` are job-level and apply to all of a job's remaining events.
    """
    tagged_events = events.withColumn(
        "event_outcome",
        F.when(~has_jobid(), "no_jobid")
        .when(~F.col("medium").eqNullSafe(CPA_MEDIUM), "other_medium")
        .when(F.col("clientid").isNull(), "no_job_record"),
    )
    totals = tagged_events.groupBy(*JOB_KEY, "event_outcome").agg(
        F.count("*").alias("event_count"),
        sum_or_zero("applicationspaid").alias("applications"),
        sum_or_zero("bestcost").alias("logged_cost"),
        sum_or_zero(attributed_cost()).alias("cost_units"),
    )
    record_keys = (
        records.select(*JOB_KEY).distinct().withColumn("recorded", F.lit(True))
    )
    job_outcome = (
        F.when(F.col("recorded").isNull(), "no_job_record")
        .when(F.col("applications") == 0, "no_applications")
        .when(F.col("cost_units") == 0, "no_cost")
    )
    classified = materialize(
        totals.join(record_keys, JOB_KEY, "left").withColumn("job_outcome", job_outcome)
    )

    outcome = F.coalesce("event_outcome", "job_outcome", F.lit(KEPT)).alias("outcome")
    summary = classified.groupBy("clientid", outcome).agg(
        *(
            F.sum(name).alias(name)
            for name in ("event_count", "applications", "logged_cost")
        )
    )
    dropped_jobs = classified.filter(
        F.col("event_outcome").isNull() & F.col("job_outcome").isNotNull()
    )
    joined = join_lookups(
        tagged_events, Lookup.of(dropped_jobs.select(*JOB_KEY, "job_outcome"), JOB_KEY)
    )
    dropped_events = joined.select(*events.columns, outcome).filter(
        F.col("outcome") != KEPT
    )
    return ExtractionAudit(summary, dropped_events)


def find_unmatched_jobs(events: DataFrame, records: DataFrame) -> DataFrame:
    """Return jobs present in only one input, with ``missing`` set to ``record`` or ``events``."""
    df = events.select(
        *JOB_KEY, "applicationspaid", F.lit(True).alias("is_event")
    ).unionByName(
        records.select(*JOB_KEY, F.lit(False).alias("is_event")),
        allowMissingColumns=True,
    )
    missing = F.when(F.bool_and("is_event"), "record").when(
        ~F.bool_or("is_event"), "events"
    )
    return (
        df.filter(has_job_key())
        .groupBy(*JOB_KEY)
        .agg(
            missing.alias("missing"),
            F.count("*").alias("row_count"),
            sum_or_zero("applicationspaid").alias("applications"),
        )
        .filter(F.col("missing").isNotNull())
    )


def multi_code_overcount(events: DataFrame, records: DataFrame) -> DataFrame:
    """Count applications duplicated in the feature table by multi-code jobs, per client."""
    num_codes = F.col("codes")
    code_counts = (
        records.select(*JOB_CODE_KEY)
        .distinct()
        .groupBy(*JOB_KEY)
        .agg(F.count("*").alias("codes"))
    )
    return (
        priced_jobs(events)
        .join(code_counts, JOB_KEY)
        .groupBy("clientid")
        .agg(
            F.count("*").alias("job_count"),
            F.count_if(num_codes > 1).alias("multi_code_jobs"),
            F.sum(num_codes).alias("feature_rows"),
            F.sum("applications").alias("applications"),
            F.sum((num_codes - 1) * F.col("applications")).alias(
                "repeated_applications"
            ),
        )
    )
