"""Corpus pipeline: quality filtering, near-deduplication, span deduplication and sequence packing.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve their input columns, regardless of name. The first stage drops null, empty
and very short texts. Every stage drops rows with a null ``doc_id`` and deduplicates by ``doc_id``,
keeping the row whose text sorts last. Nulls in other columns pass through, texts are never
truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobforecast.llm.inputs import load_corpus, deduplicate_by_id
from jobforecast.llm.joins import hint_shuffle_hash
from jobforecast.llm.near_dedup import find_near_duplicates
from jobforecast.llm.packing import build_packing_manifest
from jobforecast.llm.quality import WORD_PATTERN, score_quality
from jobforecast.llm.sentence_dedup import deduplicate_text_spans
from jobforecast.llm.workspace import workspace


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules."""
    docs = deduplicate_by_id(docs)
    quality_df, _ = score_quality(docs)
    return _filter_rejected_docs(docs, quality_df)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates."""
    docs = deduplicate_by_id(docs)
    return _filter_rejected_docs(docs, find_near_duplicates(docs))


def cut_repeated_spans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate sentence spans, update ``n_chars``, and drop texts with no words left."""
    cleaned_df = deduplicate_text_spans(docs).filter(F.col("text").rlike(WORD_PATTERN))
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 1,024-token training sequence."""
    return build_packing_manifest(docs)


def _filter_rejected_docs(docs: DataFrame, flags_df: DataFrame) -> DataFrame:
    rejected_df = hint_shuffle_hash(flags_df.filter(~F.col("kept")).select("doc_id"))
    return docs.join(rejected_df, docs["doc_id"] == rejected_df["doc_id"], "left_anti")


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_dedup", drop_near_duplicates),
    ("sentence_dedup", cut_repeated_spans),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet."""
    docs = load_corpus(spark, sf_dir)
    *filter_stages, (_, final_stage) = STAGES
    with workspace(spark) as ws:
        for _, stage in filter_stages:
            previous_docs, docs = docs, ws.store(stage(spark, docs, sf_dir))
            ws.release(previous_docs)
        return ws.result(final_stage(spark, docs, sf_dir))
