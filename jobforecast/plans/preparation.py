"""Queries that clean, encode and split the training inputs."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobforecast.functions.text import tokenize
from jobforecast.models.presets import FOREST_FEATURE_SETS
from jobforecast.operators import cleaning
from jobforecast.operators.categories import CATEGORIES, INDEX_NAMES, CategoryIndex
from jobforecast.operators.events import JOB_KEY
from jobforecast.operators.features import FeatureEncoder
from jobforecast.operators.profiling import count_label_classes
from jobforecast.operators.splits import fold, with_split
from jobforecast.operators.tokens import Vocabulary, explode_source_tokens
from jobforecast.sources.folders import new_folder_path
from jobforecast.sources.tables import load_table
from jobforecast.workflows.typed_tables import publish_typed_table


def clean_paid_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the paid ad history as a typed table, with missing numeric features filled."""
    history = load_table(spark, data_dir, "paid_history")
    return publish_typed_table(
        cleaning.clean_paid_history(history),
        cleaning.PAID_LABEL.unusable(history),
        output or new_folder_path(spark, "clean_paid_history"),
    )


def clean_spend_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the ad spend history as a typed table, with missing numeric features filled."""
    history = load_table(spark, data_dir, "spend_history")
    return publish_typed_table(
        cleaning.clean_spend_history(history),
        cleaning.SPEND_LABEL.unusable(history),
        output or new_folder_path(spark, "clean_spend_history"),
    )


def _fit_category_index(
    spark: SparkSession, data_dir: str, path: str | None
) -> CategoryIndex:
    history = cleaning.with_detailed_codes(load_table(spark, data_dir, "paid_history"))
    return CategoryIndex.fit(history, CATEGORIES, path)


def index_categories(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit, save and return frequency-ordered category indexes for state, city and occupation."""
    return _fit_category_index(
        spark, data_dir, output or new_folder_path(spark, "categories")
    ).entries


def index_unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode current job records with mappings fitted on history; unseen values share one index."""
    records = cleaning.with_detailed_codes(load_table(spark, data_dir, "job_records"))
    encoded_df = _fit_category_index(spark, data_dir, None).encode(records, INDEX_NAMES)
    return encoded_df.select(*JOB_KEY, *INDEX_NAMES.values())


def tokenize_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each ad's source list into lowercase tokens, both by word and by source."""
    return explode_source_tokens(load_table(spark, data_dir, "paid_history"))


def count_vectorize(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save a source token vocabulary and return the entries of each ad's sparse count vector."""
    history = load_table(spark, data_dir, "paid_history")
    ads = history.select(*JOB_KEY, tokenize(F.col("source")).alias("tokens"))
    vocabulary = Vocabulary.fit(
        ads, "tokens", output or new_folder_path(spark, "vocabulary")
    )
    entries = vocabulary.expand(vocabulary.vectorize(ads, "tokens", "counts"), "counts")
    return entries.select(*JOB_KEY, "token", "token_index", "token_count")


def assemble_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled ad's six forest feature vectors, one per row, in columns x1 to x3."""
    ads = cleaning.clean_paid_history(load_table(spark, data_dir, "paid_history"))
    wide_df = FeatureEncoder.fit(ads, FOREST_FEATURE_SETS).transform(ads)
    feature_structs = (
        F.struct(
            F.lit(n).alias("feature_set"),
            vector_to_array(f"features_{n}").alias("values"),
        )
        for n in FOREST_FEATURE_SETS
    )
    max_vector_size = max(map(len, FOREST_FEATURE_SETS.values()))
    feature_columns = {f"x{i + 1}": F.get("values", i) for i in range(max_vector_size)}
    long_df = wide_df.select(
        *JOB_KEY, "applications", F.inline(F.array(*feature_structs))
    )
    return long_df.withColumns(feature_columns).drop("values")


def declare_label_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the application counts valid as class labels and the number of classes required."""
    return count_label_classes(
        load_table(spark, data_dir, "paid_history"), cleaning.PAID_COUNT_LABEL
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each history row a deterministic split and folds, keeping a job's rows together."""
    split_df = with_split(load_table(spark, data_dir, "paid_history"))
    return split_df.select(
        *JOB_KEY, "onetcode", "side", *(fold(k).alias(f"fold_of_{k}") for k in (3, 4))
    )
