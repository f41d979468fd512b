"""Named queries that each apply one operator to a full table in a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobforecast.llm import bpe
from jobforecast.llm.embedding_dedup import find_embedding_duplicates
from jobforecast.llm.inputs import load_corpus
from jobforecast.llm.language_model import score_documents
from jobforecast.llm.licenses import BASE_NOTICES, NOTICES, scan_licenses
from jobforecast.llm.near_dedup import find_near_duplicates
from jobforecast.llm.packing import build_packing_manifest
from jobforecast.llm.quality import score_quality
from jobforecast.llm.sentence_dedup import remove_repeated_spans
from jobforecast.llm.suffix_dedup import remove_repeated_strings
from jobforecast.llm.token_counts import article_sections, count_section_tokens


def sentence_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the sentence spans that also occur earlier in the corpus."""
    deduplicated = remove_repeated_spans(load_corpus(spark, data_dir))
    return deduplicated.select(
        "doc_id", "text", "n_bytes", "n_removed", _array_size_as("removed", "n_spans")
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.75 on five-word shingles."""
    return find_near_duplicates(load_corpus(spark, data_dir))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, its probability of high quality and whether to keep it."""
    scored, _ = score_quality(load_corpus(spark, data_dir))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return scored.select("doc_id", *count_cols, "base_failed", "kept", "p_good")


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edge count and component within its label, at cosine similarity >= 0.98."""
    return find_embedding_duplicates(load_corpus(spark, data_dir, "embeddings"))


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of every document chunk after packing into 1,024-token sequences."""
    return build_packing_manifest(load_corpus(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on about 6/7 of the documents."""
    is_training = F.crc32(F.col("doc_id").cast("string")) % 7 != 2
    scores, _ = score_documents(load_corpus(spark, data_dir), is_training)
    return scores


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    return bpe.decode(bpe.encode(load_corpus(spark, data_dir))).select(
        "doc_id",
        _array_size_as("ids", "n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license notice matches, with a summary of the three base notices."""
    base_notice_ids = [NOTICES.index(notice) for notice in BASE_NOTICES]
    base_matches = F.filter(
        "matches", lambda match: match["notice"].isin(base_notice_ids)
    )
    return scan_licenses(load_corpus(spark, data_dir)).select(
        "doc_id",
        "n_words",
        _array_size_as(base_matches, "n_base"),
        F.array_min(base_matches["word"]).alias("first_word"),
        F.array_max(base_matches["word"]).alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct(base_matches["label"])), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
        F.to_json("matches").alias("matches"),
    )


def section_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document's title, lead sentence and body."""
    return count_section_tokens(
        load_corpus(spark, data_dir), article_sections(F.col("text"))
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 100-byte substrings seen earlier in the corpus and summarize the result per document."""
    return remove_repeated_strings(load_corpus(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        _array_size_as("removed", "n_spans"),
        F.sha2("remaining", 256).alias("kept_sha256"),
    )


def _array_size_as(array_col: Column | str, name: str) -> Column:
    return F.size(array_col).cast("long").alias(name)
