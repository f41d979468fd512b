"""Reports on traffic, applications and cost by client, source, market and time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobforecast.functions.numbers import floor_divide, sum_or_zero
from jobforecast.functions.occupations import occupation_group
from jobforecast.functions.times import MICROS_PER_WEEK, epoch_micros, month_start
from jobforecast.operators.events import (
    COST_SCALE,
    JOB_KEY,
    attributed_cost,
    cost_per_application,
    filter_events,
    has_job_key,
    job_events,
    priced_jobs,
    traffic_sum_aggs,
    with_cost_and_cpa,
)
from jobforecast.operators.extraction import creation_time_aggs
from jobforecast.operators.lookups import Lookup, join_lookups
from jobforecast.operators.ordering import exact_median, with_running_totals

_SUM_COLUMNS = ("visits", "applications", "cost_units")


def _with_event_date(events_df: DataFrame) -> DataFrame:
    timestamp = F.col("timestamp")
    return events_df.filter(timestamp.isNotNull()).withColumn(
        "event_date", timestamp.cast("date")
    )


def _aggregate_totals(
    df: DataFrame, keys: list[str], count_alias: str, *extra_sum_cols: str
) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in (*extra_sum_cols, *_SUM_COLUMNS))
    return df.groupBy(*keys).agg(F.count("*").alias(count_alias), *sums)


def compute_cost_attribution(events_df: DataFrame) -> DataFrame:
    """Compute logged and attributed cost, in cost units, per client and pricing channel."""
    return events_df.groupBy("clientid", "medium").agg(
        F.count("*").alias("event_count"),
        sum_or_zero("applicationspaid").alias("applications"),
        sum_or_zero("bestcost").alias("logged_cost"),
        sum_or_zero(attributed_cost()).alias("attributed_cost"),
    )


def compute_source_performance(events_df: DataFrame) -> DataFrame:
    """Compute reach, conversion rate and cost per application (CPA) for each source.

    Rolling up from jobs to clients to sources gives both distinct counts exactly, without the
    row expansion caused by two ``count_distinct`` calls in one aggregation.
    """
    jobs_df = job_events(events_df).groupBy("source", *JOB_KEY).agg(*traffic_sum_aggs())
    clients_df = _aggregate_totals(jobs_df, ["source", "clientid"], "job_count")
    sources_df = with_cost_and_cpa(
        _aggregate_totals(clients_df, ["source"], "client_count", "job_count")
    )
    conversion = F.try_divide("applications", "visits").alias("conversion")
    return sources_df.select(
        "source",
        "job_count",
        "client_count",
        "visits",
        "applications",
        "cost",
        "cpa",
        conversion,
    )


def daily_source_cpa(events_df: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Compute traffic, CPA and the number of late-arriving events per day and source."""
    late_cutoff = F.col("timestamp") + F.make_dt_interval(hours=F.lit(late_after_hours))
    daily_df = (
        _with_event_date(filter_events(events_df))
        .groupBy("event_date", "source")
        .agg(
            *traffic_sum_aggs(),
            F.count_if(F.col("loadedat") > late_cutoff).alias("late_events"),
        )
    )
    return with_cost_and_cpa(daily_df).select(
        "event_date", "source", "visits", "applications", "cost", "cpa", "late_events"
    )


def compute_client_cpa_trend(events_df: DataFrame) -> DataFrame:
    """Compute daily applications and cost per client, with rolling 7-day applications and CPA."""
    daily_df = (
        _with_event_date(job_events(events_df))
        .groupBy("clientid", "event_date")
        .agg(*traffic_sum_aggs())
    )
    window_7d = Window.partitionBy("clientid").orderBy("day_no").rangeBetween(-6, 0)
    applications_7d = F.sum("applications").over(window_7d)
    return daily_df.withColumn("day_no", F.unix_date("event_date")).select(
        "clientid",
        "event_date",
        "applications",
        (F.col("cost_units") / COST_SCALE).alias("cost"),
        applications_7d.alias("applications_7d"),
        cost_per_application(
            F.sum("cost_units").over(window_7d), applications_7d
        ).alias("cpa_7d"),
    )


def build_job_month_end_snapshots(events_df: DataFrame) -> DataFrame:
    """Build each job's cumulative features as of the end of every month in which it had traffic.

    A single pass computes both the monthly sums and the first month each source appeared for the
    job. A running count of those first appearances gives the cumulative distinct source count.
    """
    dated_df = _with_event_date(job_events(events_df)).withColumn(
        "month", month_start(F.col("timestamp"))
    )
    grouped_df = dated_df.groupingSets(
        [[*JOB_KEY, "month"], [*JOB_KEY, "source"]], *JOB_KEY, "month", "source"
    ).agg(F.min("timestamp").alias("first_event"), *traffic_sum_aggs())
    is_monthly = F.col("month").isNotNull()
    monthly_df = grouped_df.groupBy(
        *JOB_KEY, month_start(F.col("first_event")).alias("month_start")
    ).agg(
        F.count("source").alias("num_sources"),
        *(F.sum(F.when(is_monthly, F.col(name))).alias(name) for name in _SUM_COLUMNS),
    )
    window = Window.partitionBy(*JOB_KEY).orderBy("month_start")
    running_totals = (
        F.sum(name).over(window).alias(name) for name in ("num_sources", *_SUM_COLUMNS)
    )
    return with_cost_and_cpa(
        monthly_df.select(*JOB_KEY, "month_start", *running_totals)
    )


def applications_by_ad_age(events_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Compute traffic and CPA by ad age, in whole weeks since the ad's mean creation time."""
    # Event times are whole microseconds, so rounding the mean up never changes an event's week.
    mean_created = -floor_divide(-F.col("created_sum"), F.col("created_count"))
    creation_df = (
        records_df.filter(has_job_key() & F.col("datecreatedclient").isNotNull())
        .groupBy(*JOB_KEY)
        .agg(*creation_time_aggs())
        .select(*JOB_KEY, mean_created.alias("created"))
    )
    joined_df = join_lookups(
        _with_event_date(job_events(events_df)),
        Lookup.of(creation_df, JOB_KEY),
        how="inner",
    )
    age_week = floor_divide(
        epoch_micros(F.col("timestamp")) - F.col("created"), MICROS_PER_WEEK
    )
    job_weeks_df = joined_df.groupBy(age_week.alias("age_week"), *JOB_KEY).agg(
        *traffic_sum_aggs()
    )
    return with_cost_and_cpa(_aggregate_totals(job_weeks_df, ["age_week"], "job_count"))


def market_cpa_benchmarks(events_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Compute pooled and exact median CPA by occupation group and state.

    ``grain`` distinguishes detail rows (``both``) from subtotals (``occupation``, ``state``,
    ``all``). A job counts once in each detail row and subtotal that matches any of its records.
    """
    jobs_df = priced_jobs(events_df).filter(
        (F.col("applications") > 0) & (F.col("cost_units") > 0)
    )
    markets_df = records_df.select(
        *JOB_KEY, occupation_group(F.col("onetcode")).alias("occupation"), "state"
    )
    job_cols = [*JOB_KEY, "applications", "cost_units", "cpa"]
    # Listed in Spark's grouping ID order.
    grains = {
        "both": [*job_cols, "occupation", "state"],
        "occupation": [*job_cols, "occupation"],
        "state": [*job_cols, "state"],
        "all": job_cols,
    }
    jobs_by_grain_df = (
        jobs_df.join(markets_df.distinct(), JOB_KEY)
        .groupingSets(list(grains.values()), *grains["both"])
        .agg(F.lit(list(grains))[F.grouping_id()].alias("grain"))
    )
    market_keys = ["grain", "occupation", "state"]
    cpa_counts_df = jobs_by_grain_df.groupBy(*market_keys, "cpa").agg(
        F.count("*").alias("jobs"),
        F.sum("applications").alias("applications"),
        F.sum("cost_units").alias("cost_units"),
    )
    return (
        with_running_totals(cpa_counts_df, market_keys, ["cpa"], ["jobs"])
        .groupBy(*market_keys)
        .agg(
            F.sum("jobs").alias("job_count"),
            cost_per_application(F.sum("cost_units"), F.sum("applications")).alias(
                "cpa"
            ),
            exact_median("cpa", "jobs").alias("median_cpa"),
        )
    )
