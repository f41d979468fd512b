"""Validate incoming ad events and ingest them exactly once."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from jobforecast.functions.numbers import sum_or_zero
from jobforecast.operators.events import has_jobid, has_job_key
from jobforecast.sources.schemas import AD_EVENTS
from jobforecast.streaming.arrivals import create_checkpointed_writer


def _event_date() -> Column:
    return F.col("timestamp").cast("date")


@dataclass(frozen=True)
class EventLanding:
    """Landing zone with ``events``, partitioned by ``event_date``, and a ``quarantine`` table.

    Both are written by Spark's file sink, whose metadata log hides files from uncommitted batches.
    """

    spark: SparkSession
    path: str

    def start(
        self, events: DataFrame, trigger_interval: str | None = None
    ) -> list[StreamingQuery]:
        """Ingest events that have a job key; quarantine the rest with the reason in ``outcome``."""
        # Rebalance to avoid small files while still splitting skewed dates across tasks.
        valid_df = events.filter(has_job_key()).withColumn("event_date", _event_date())
        events_writer = create_checkpointed_writer(
            valid_df.hint("rebalance", "event_date"),
            f"{self.path}/events",
            trigger_interval,
        )
        outcome = F.when(has_jobid(), "no_clientid").otherwise("no_jobid")
        invalid_df = events.filter(~has_job_key()).withColumn("outcome", outcome)
        quarantine_writer = create_checkpointed_writer(
            invalid_df, f"{self.path}/quarantine", trigger_interval
        )
        return [
            events_writer.start(
                f"{self.path}/events", "parquet", partitionBy="event_date"
            ),
            quarantine_writer.start(f"{self.path}/quarantine", "parquet"),
        ]

    def landed(self) -> DataFrame:
        """Return the valid events with their ``event_date``."""
        schema = StructType([*AD_EVENTS]).add("event_date", "date")
        return self.spark.read.schema(schema).parquet(f"{self.path}/events")

    def quarantined(self) -> DataFrame:
        """Return the quarantined events with their ``outcome``."""
        schema = StructType([*AD_EVENTS]).add("outcome", "string")
        return self.spark.read.schema(schema).parquet(f"{self.path}/quarantine")

    def read(self) -> DataFrame:
        """Aggregate all stored events by outcome and date."""
        landed_df = self.landed().withColumn("outcome", F.lit("landed"))
        all_events = landed_df.unionByName(
            self.quarantined().withColumn("event_date", _event_date())
        )
        return all_events.groupBy("outcome", "event_date").agg(
            F.count("*").alias("event_count"),
            sum_or_zero("applicationspaid").alias("applications"),
            sum_or_zero("bestcost").alias("logged_cost"),
        )
