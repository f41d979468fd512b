"""Publish parsed job history as a typed table, along with its rejected rows."""

import logging

from pyspark.sql import DataFrame

from jobforecast.sources.folders import publishing, store, write_json

logger = logging.getLogger(__name__)


def publish_typed_table(
    typed_df: DataFrame, rejected_df: DataFrame, output_dir: str
) -> DataFrame:
    """Write ``table``, ``rejected`` and a ``report.json`` with the rejected row count.

    Returns the published table.
    """
    spark = typed_df.sparkSession
    with publishing(spark, output_dir) as staging_dir:
        typed_df.write.parquet(f"{staging_dir}/table")
        rejected_count = store(rejected_df, f"{staging_dir}/rejected").count()
        write_json(
            spark, f"{staging_dir}/report.json", {"rejected_rows": rejected_count}
        )
    logger.info(
        "set aside %d rows without a usable label in %s", rejected_count, output_dir
    )
    return spark.read.schema(typed_df.schema).parquet(f"{output_dir}/table")
