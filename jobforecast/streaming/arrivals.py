"""Streaming file sources, checkpointed writers and helpers to replay stored tables as streams."""

import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import pairwise
from typing import Protocol

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from jobforecast.functions.times import moment
from jobforecast.sources.csv_files import CSV_READ_OPTIONS
from jobforecast.sources.folders import move
from jobforecast.sources.schemas import string_schema

INBOX_OPTIONS = {
    "recursiveFileLookup": True,
    # Cap the micro-batch size when processing a large backlog.
    "maxBytesPerTrigger": 256 << 30,
    # By default, Spark silently skips files more than a week older than the newest file.
    "maxFileAge": "36500d",
}
NUM_DELIVERIES = 3


class StreamingJob(Protocol):
    """A job that writes a stream to storage and resumes from its checkpoint on restart."""

    def start(
        self, df: DataFrame, /, trigger_interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start the queries. See :func:`create_checkpointed_writer` for ``trigger_interval``."""

    def read(self) -> DataFrame:
        """Return the job's current output."""


def _create_stream_reader(spark: SparkSession, schema: StructType) -> DataStreamReader:
    return spark.readStream.schema(schema).options(**INBOX_OPTIONS)


def read_parquet_stream(
    spark: SparkSession, input_dir: str, schema: StructType
) -> DataFrame:
    """Stream Parquet files as they are moved into ``input_dir`` or its subdirectories."""
    return _create_stream_reader(spark, schema).parquet(input_dir)


def read_csv_stream(
    spark: SparkSession, input_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Stream headerless CSV files moved into ``input_dir``, reading leading fields as strings."""
    return (
        _create_stream_reader(spark, string_schema(columns))
        .options(**CSV_READ_OPTIONS)
        .csv(input_dir)
    )


def create_checkpointed_writer(
    df: DataFrame, path: str, trigger_interval: str | None
) -> DataStreamWriter:
    """Create a writer that checkpoints under ``path``, keeping output and checkpoint together.

    The query polls for new files every ``trigger_interval``, such as ``"5 minutes"``. Without an
    interval, it processes all available data and stops.
    """
    writer = df.writeStream.option("checkpointLocation", f"{path}/_checkpoint")
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()


def build_load_filters(*boundaries: Column) -> list[Column]:
    """Build filters for consecutive ``loadedat`` ranges. Nulls fall in the first range."""
    loaded_at = F.col("loadedat")
    range_filters = (
        (loaded_at >= start) & (loaded_at < end) for start, end in pairwise(boundaries)
    )
    return [
        loaded_at.isNull() | (loaded_at < boundaries[0]),
        *range_filters,
        loaded_at >= boundaries[-1],
    ]


def split_by_load_time(df: DataFrame) -> list[DataFrame]:
    """Split a DataFrame into batches that cover equal ``loadedat`` intervals."""
    min_ts, max_ts = df.agg(F.min("loadedat"), F.max("loadedat")).first()
    if min_ts == max_ts:
        return split_by_content(df)
    boundaries = (
        min_ts + (max_ts - min_ts) * n / NUM_DELIVERIES
        for n in range(1, NUM_DELIVERIES)
    )
    return [
        df.filter(condition)
        for condition in build_load_filters(*(moment(str(ts)) for ts in boundaries))
    ]


def split_by_content(df: DataFrame) -> list[DataFrame]:
    """Split a DataFrame without usable load times into similarly sized batches by row hash."""
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(NUM_DELIVERIES))
    return [df.filter(bucket == bucket_id) for bucket_id in range(NUM_DELIVERIES)]


def replay_deliveries(
    batches: Sequence[DataFrame],
    input_dir: str,
    start_queries: Callable[[], Sequence[StreamingQuery]],
    file_format: str = "parquet",
) -> None:
    """Backfill a streaming job by replaying stored rows unchanged, one batch at a time.

    After moving each batch into ``input_dir``, call ``start_queries`` and wait for the queries
    to catch up.
    """
    spark = batches[0].sparkSession

    @inheritable_thread_target(spark)
    def stage_batch(df: DataFrame) -> str:
        dir_name = uuid.uuid4().hex
        df.write.format(file_format).save(f"{input_dir}/_{dir_name}")
        return dir_name

    # Stage batches concurrently: one batch may span only a few files and leave most cores idle.
    with ThreadPoolExecutor() as pool:
        dir_names = list(pool.map(stage_batch, batches))
    for dir_name in dir_names:
        move(spark, f"{input_dir}/_{dir_name}", f"{input_dir}/{dir_name}")
        await_all(start_queries())
