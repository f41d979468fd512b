"""Input loading and normalisation shared by all operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobforecast.sources.tables import require_columns

# Below this many bytes per core, a file scan produces too few partitions to use all cores.
_SPLIT_BYTES = 4 << 20


def load_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, repartitioning small tables to use all cores."""
    df = spark.read.parquet(f"{data_dir}/{table_name}.parquet")
    n_cores = spark.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    return (
        df.repartition(n_cores)
        if _SPLIT_BYTES < size_bytes < n_cores * _SPLIT_BYTES
        else df
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the planner's size estimate. It tends to be high and is only used for task counts."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Return one row per id, for operators whose results are joined back by id.

    Rows with a null id are dropped because results cannot reference them. For duplicate ids, the
    row with the greatest ``content_col`` is kept. If ids are already unique, only the id column is
    shuffled.
    """
    require_columns(df, [id_col, content_col])
    non_null_df = df.filter(F.col(id_col).isNotNull())
    if not non_null_df.groupBy(id_col).count().filter(F.col("count") > 1).count():
        return non_null_df
    sort_key = F.struct(content_col, F.struct("*").cast("string"))
    return (
        non_null_df.groupBy(id_col)
        .agg(F.max_by(F.struct("*"), sort_key).alias("row"))
        .select("row.*")
    )


def select_texts(docs_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_cols``, replacing null text with an empty string."""
    require_columns(docs_df, ["doc_id", "text"])
    text = F.coalesce("text", F.lit("")).alias("text")
    return docs_df.select(F.col("doc_id").cast("long"), text, *extra_cols)


def select_utf8_texts(docs_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Like :func:`select_texts`, but replace invalid UTF-8 bytes with U+FFFD."""
    return select_texts(docs_df, *extra_cols).withColumn(
        "text", F.make_valid_utf8("text")
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if an array lambda references it."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]
