"""Job feature store, updated incrementally by merging batches of events and job records."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobforecast.operators.events import JOB_KEY, has_job_key
from jobforecast.operators.extraction import (
    JOB_CODE_KEY,
    JOB_SOURCE_KEY,
    MEASURES,
    has_valid_cpa,
    join_summaries,
    summarise_records,
    aggregate_traffic_by_job,
    aggregate_traffic_by_source,
    traffic_rollup_aggs,
)
from jobforecast.sources.batch_tables import (
    BATCH_COLUMN,
    DELETED,
    BatchTable,
    keep_latest,
)
from jobforecast.sources.folders import materialize

logger = logging.getLogger(__name__)

_COLUMNS = [*JOB_CODE_KEY, *MEASURES, "last_batch"]


@dataclass(frozen=True)
class LoadReport:
    """Counts of the rows changed by a batch and of its events with no matching job record yet."""

    batch: int
    inserted: int = 0
    updated: int = 0
    deleted: int = 0
    early_events: int = 0


def _merge_traffic_summaries(summaries: DataFrame) -> DataFrame:
    max_batch_aggs = (
        F.max(name).alias(name) for name in ("traffic_batch", BATCH_COLUMN)
    )
    return summaries.groupBy(*JOB_SOURCE_KEY).agg(
        *traffic_rollup_aggs(), *max_batch_aggs
    )


def _merge_record_summaries(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy(*JOB_CODE_KEY).agg(
        *(F.sum(c).alias(c) for c in ("created_sum", "created_count")),
        *(F.max(c).alias(c) for c in ("record_batch", BATCH_COLUMN)),
    )


class JobFeatureStore:
    """Incrementally maintained job features that match a full recompute after every batch.

    The store keeps per-job aggregates for each batch, so raw rows are read once and late data is
    never dropped. Each step commits independently and is idempotent: reapplying a completed batch
    is a no-op, and reapplying an interrupted batch completes it. The tables are clustered by job,
    so a small batch scans only a small part of each table, once.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._traffic = BatchTable(
            spark, f"{path}/traffic", _merge_traffic_summaries, layout=JOB_KEY
        )
        self._records = BatchTable(
            spark, f"{path}/records", _merge_record_summaries, layout=JOB_KEY
        )
        deduplicate = keep_latest(JOB_CODE_KEY)
        self._features = BatchTable(
            spark, f"{path}/features", deduplicate, layout=JOB_KEY
        )

    def read(self) -> DataFrame:
        """Return the current features. ``last_batch`` is the latest batch that affected a row."""
        return self._features.read().select(*_COLUMNS)

    def apply(self, batch_id: int, events: DataFrame, records: DataFrame) -> LoadReport:
        """Merge one batch. Batch IDs must increase, and an ID must always refer to the same data."""
        last_committed_id = max(self._features.batches(), default=-1)
        incomplete_ids = [
            prior_id
            for prior_id in self._traffic.batches()
            if last_committed_id < prior_id < batch_id
        ]
        if incomplete_ids:
            raise ValueError(
                f"batch {incomplete_ids[0]} was interrupted; apply it again first"
            )
        traffic = aggregate_traffic_by_source(events).withColumn(
            "traffic_batch", F.lit(batch_id)
        )
        record_summaries = summarise_records(records).withColumn(
            "record_batch", F.lit(batch_id)
        )
        self._traffic.commit(batch_id, traffic)
        self._records.commit(batch_id, record_summaries.filter(has_job_key()))

        affected_jobs = self._touched_jobs(batch_id)
        merged_records = materialize(self._records.read(batch_id, affected_jobs))
        self._features.commit(
            batch_id, self._changes(batch_id, affected_jobs, merged_records)
        )
        report = self._report(batch_id, merged_records)
        logger.info("%s", report)
        return report

    def _touched_jobs(self, batch_id: int) -> DataFrame | None:
        """Return a batch's distinct job keys, or None for the first, which affects all jobs."""
        if batch_id == self._traffic.batches()[0]:
            return None
        traffic = self._traffic.changes(batch_id)
        records = self._records.changes(batch_id)
        return materialize(
            traffic.select(*JOB_KEY).union(records.select(*JOB_KEY)).distinct()
        )

    def _changes(
        self, batch_id: int, affected_jobs: DataFrame | None, records: DataFrame
    ) -> DataFrame:
        """Compute a batch's inserts, updates and deletes from all summaries of the affected jobs."""
        max_batch_agg = F.max("traffic_batch").alias("traffic_batch")
        features_df = (
            join_summaries(
                aggregate_traffic_by_job(
                    self._traffic.read(batch_id, affected_jobs), max_batch_agg
                ),
                records,
            )
            .withColumn("last_batch", F.greatest("traffic_batch", "record_batch"))
            .filter(F.col("last_batch") == batch_id)
        )
        if affected_jobs is None:
            features_df = features_df.withColumn("stored", F.lit(False))
        else:
            # Use a struct as a null-safe join key, since a job's occupation code may be null.
            join_key = F.struct(*JOB_CODE_KEY).alias("key")
            previous_df = self._features.read(batch_id - 1, affected_jobs)
            existing_keys = previous_df.select(join_key, F.lit(True).alias("stored"))
            features_df = (
                features_df.select("*", join_key)
                .join(existing_keys, "key", "left")
                .fillna(False, "stored")
            )
        is_stored = F.col("stored")
        is_valid = has_valid_cpa()
        change_type = (
            F.when(~is_valid, "deleted")
            .when(is_stored, "updated")
            .otherwise("inserted")
        )
        changed_df = features_df.filter(is_stored | is_valid)
        return changed_df.select(
            *_COLUMNS, change_type.alias("change"), (~is_valid).alias(DELETED)
        )

    def _report(self, batch_id: int, records: DataFrame) -> LoadReport:
        unmatched_traffic = self._traffic.changes(batch_id).join(
            records, JOB_KEY, "left_anti"
        )
        counts_df = (
            self._features.changes(batch_id)
            .select("change", F.lit(1).alias("n"))
            .union(unmatched_traffic.select(F.lit("early_events"), "event_count"))
        )
        return LoadReport(
            batch_id, **dict(counts_df.groupBy("change").sum("n").collect())
        )
