"""Remove byte ranges from document text."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobforecast.llm.inputs import let
from jobforecast.llm.joins import hint_shuffle_hash

_RANGES_TYPE = "array<struct<start: int, end: int>>"


def merge_ranges(ranges_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``[start, end)`` ranges per ``doc_id`` into ``removed``."""
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    preceding_window = doc_window.rowsBetween(Window.unboundedPreceding, -1)
    is_new_range = F.col("reach").isNull() | (F.col("start") > F.col("reach"))

    def collect_at_range_starts(col_name: str) -> Column:
        return F.sort_array(F.collect_list(F.when(is_new_range, F.col(col_name))))

    merged_ranges = F.arrays_zip(
        collect_at_range_starts("start"),
        F.array_append(collect_at_range_starts("reach"), F.max("end")),
    )
    running_max_df = ranges_df.withColumn("reach", F.max("end").over(preceding_window))
    return running_max_df.groupBy("doc_id").agg(
        merged_ranges.cast(_RANGES_TYPE).alias("removed")
    )


def remove_ranges(docs: DataFrame, ranges_df: DataFrame) -> DataFrame:
    """Return ``remaining`` bytes, ``removed`` ranges, ``n_bytes`` and ``n_removed`` per document."""
    removed = F.coalesce("removed", F.array().cast(_RANGES_TYPE))
    n_removed = F.aggregate(
        removed, F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return docs.join(hint_shuffle_hash(ranges_df), "doc_id", "left").select(
        "doc_id",
        _remaining_bytes(F.col("text"), F.col("removed")).alias("remaining"),
        removed.alias("removed"),
        F.octet_length("text").cast("long").alias("n_bytes"),
        n_removed.cast("long").alias("n_removed"),
    )


def rewrite_texts(docs: DataFrame, ranges_df: DataFrame) -> DataFrame:
    """Remove character-aligned byte ranges from ``text``, preserving all other columns."""
    joined_df = docs.select("doc_id", F.struct("*").alias("row")).join(
        hint_shuffle_hash(ranges_df), "doc_id", "left"
    )
    text = _remaining_bytes(F.col("row.text"), F.col("removed")).cast("string")
    # Expand the struct with a generator so that a downstream filter does not recompute the text.
    return joined_df.select(
        F.inline_outer(F.array(F.col("row").withField("text", text)))
    )


def _remaining_bytes(text: Column, removed: Column) -> Column:
    starts = F.array_prepend(removed["end"], 0)
    ends = F.array_append(removed["start"], F.octet_length(text))

    def concat_remaining_segments(data: Column) -> Column:
        # Spark concatenates strings bytewise, even when a range splits a multibyte character.
        segments = F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
        )
        return F.array_join(segments, "").cast("binary")

    text_bytes = text.cast("binary")
    return F.when(removed.isNull(), text_bytes).otherwise(
        let(text_bytes, concat_remaining_segments)
    )
