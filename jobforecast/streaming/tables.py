"""Aggregate tables that are updated incrementally from a stream.

Each table uses the same operators as its batch equivalent. Spark keeps the running aggregates
in its state store and emits the rows changed by each micro-batch, which are then committed to
a :class:`BatchTable`. There is no watermark because late data must always be included.
"""

from collections.abc import Callable, Sequence
from functools import cached_property
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobforecast.operators.events import JOB_KEY, has_job_key
from jobforecast.operators.extraction import (
    JOB_CODE_KEY,
    MEASURES,
    extract_event_traffic,
    has_valid_cpa,
    job_dimension,
    join_summaries,
    summarise_records,
    traffic_rollup_aggs,
)
from jobforecast.operators.layout import cached
from jobforecast.operators.traffic import daily_source_cpa
from jobforecast.session import settings
from jobforecast.sources.batch_tables import DELETED, BatchTable, keep_latest
from jobforecast.sources.folders import materialize
from jobforecast.streaming.arrivals import create_checkpointed_writer

# State grows with the number of keys, so keep it on disk unless the session sets another provider.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# A query copies the session config at startup, so queries must start one at a time.
_QUERY_START_LOCK = Lock()


class StreamedTable:
    """A stored table with one row per key, upserted from a streaming aggregation."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self.table = BatchTable(spark, path, keep_latest(keys))

    def read(self) -> DataFrame:
        """Return the table as of the last committed micro-batch."""
        return self.table.read()

    def _upsert(
        self,
        aggregated_df: DataFrame,
        trigger_interval: str | None,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> list[StreamingQuery]:
        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Spark only commits state when a batch is fully evaluated. A retried batch or a join
            # with an empty side would skip that, so force evaluation with a noop write first.
            with cached(batch_df):
                batch_df.write.format("noop").mode("append").save()
                self.table.commit(batch_id, transform(batch_df))

        writer = create_checkpointed_writer(
            aggregated_df, self.table.path, trigger_interval
        )
        with _QUERY_START_LOCK, settings(self.table.spark, ROCKSDB_STATE_STORE_CONF):
            return [writer.outputMode("update").foreachBatch(commit_batch).start()]


class DailySourceCpa(StreamedTable):
    """Cost per application by date and source. Late events update their original event date."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, ["event_date", "source"])

    def start(
        self, events: DataFrame, trigger_interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start updating the table from a stream of ad events."""
        return self._upsert(daily_source_cpa(events), trigger_interval)


class JobDimension(StreamedTable):
    """Dimension table of jobs and occupation codes. New records are merged with earlier ones."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, JOB_CODE_KEY)

    def start(
        self, records: DataFrame, trigger_interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start updating the table from a stream of job records."""
        return self._upsert(job_dimension(records), trigger_interval)


class JobFeatures(StreamedTable):
    """Features for jobs in a static records table. Rows are deleted if ``cpa`` becomes invalid."""

    def __init__(self, spark: SparkSession, path: str, records: DataFrame):
        super().__init__(spark, path, JOB_CODE_KEY)
        self._records = records

    @cached_property
    def _jobs(self) -> DataFrame:
        return materialize(summarise_records(self._records.filter(has_job_key())))

    def start(
        self, events: DataFrame, trigger_interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start updating the table from a stream of ad events."""
        jobs = self._jobs

        def build_features(traffic: DataFrame) -> DataFrame:
            joined_df = join_summaries(traffic, jobs)
            return joined_df.select(
                *JOB_CODE_KEY, *MEASURES, (~has_valid_cpa()).alias(DELETED)
            )

        # Update mode allows only one aggregation, so keep each job's distinct sources in state.
        num_sources = F.size(F.collect_set("source")).cast("long").alias("num_sources")
        totals = (
            extract_event_traffic(events)
            .groupBy(*JOB_KEY)
            .agg(num_sources, *traffic_rollup_aggs())
        )
        return self._upsert(totals, trigger_interval, build_features)
