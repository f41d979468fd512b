"""Export train/test splits as headerless CSV, label first, for ML tools outside Spark."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobforecast.functions.text import trim_to_null
from jobforecast.operators.categories import CATEGORIES, INDEX_NAMES, CategoryIndex
from jobforecast.operators.cleaning import SPEND_LABEL
from jobforecast.operators.extraction import spend_training_table
from jobforecast.operators.splits import (
    SEED,
    TEST,
    TRAIN,
    random_split_column,
    with_split,
)
from jobforecast.sources.csv_files import read_csv_positional, write_csv
from jobforecast.sources.folders import (
    make_folder,
    move,
    publishing,
    read_json,
    write_json,
)
from jobforecast.sources.schemas import LEARNER_FIELDS
from jobforecast.sources.tables import conform_to_schema, require_columns


def read_train_test_csv(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    columns: Sequence[str],
    multiline: bool = False,
) -> DataFrame:
    """Read headerless train and test CSV as strings, recording each row's split in ``side``."""
    train_df, test_df = (
        read_csv_positional(spark, path, columns, multiline).select(
            F.lit(split).alias("side"), "*"
        )
        for split, path in ((TRAIN, train_path), (TEST, test_path))
    )
    return train_df.unionByName(test_df)


@dataclass(frozen=True)
class Export:
    """A published export containing ``train`` and ``test`` directories and a ``schema.json``."""

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        """Read the train and test sets, recording each row's split in ``side``."""
        schema = StructType.fromJson(read_json(self.spark, f"{self.path}/schema.json"))
        train_path = f"{self.path}/{TRAIN}"
        test_path = f"{self.path}/{TEST}"
        raw_df = read_train_test_csv(
            self.spark, train_path, test_path, schema.names, multiline=True
        )
        return conform_to_schema(raw_df, StructType([raw_df.schema["side"], *schema]))


def export_train_test(
    extract: DataFrame,
    output: str,
    indexed_cols: Sequence[str] = (),
    label: str = SPEND_LABEL.name,
    overwrite: bool = False,
    seed: int = SEED,
) -> Export:
    """Export a random 70/30 split of a string-typed extract, dropping categorical columns.

    The remaining columns are written as trimmed strings. Categorical columns in ``indexed_cols``
    are indexed by frequency and appended to each row; their mappings are saved in ``categories``.
    """
    spark = extract.sparkSession
    require_columns(extract, [label, *indexed_cols])
    export_cols = [
        label,
        *(name for name in extract.columns if name not in (label, *CATEGORIES)),
    ]
    index_names = {column: INDEX_NAMES[column] for column in indexed_cols}
    with publishing(spark, output, overwrite) as staging_dir:
        df = extract
        if indexed_cols:
            df = CategoryIndex.fit(
                extract, indexed_cols, f"{staging_dir}/categories"
            ).encode(df, index_names)
        trimmed_cols = (trim_to_null(F.col(name)).alias(name) for name in export_cols)
        split_col = random_split_column(seed=seed).alias("side")
        _write_train_test_splits(
            df.select(split_col, *trimmed_cols, *index_names.values()), staging_dir
        )
    return Export(spark, output)


def export_learner_files(
    events: DataFrame, records: DataFrame, output: str, overwrite: bool = False
) -> Export:
    """Export one numeric row per job that has all four measures, split by job key."""
    measures = ["applicationspaid", "spend", "visitsorganic", "age"]
    jobs = with_split(spend_training_table(events, records).dropna(subset=measures))
    numeric_df = jobs.select("side", *(F.col(name).cast("double") for name in measures))
    with publishing(events.sparkSession, output, overwrite) as staging_dir:
        _write_train_test_splits(numeric_df.toDF("side", *LEARNER_FIELDS), staging_dir)
    return Export(events.sparkSession, output)


def _write_train_test_splits(df: DataFrame, output_dir: str) -> None:
    """Write both splits in a single pass so that each row is assigned exactly once."""
    spark = df.sparkSession
    write_csv(df, f"{output_dir}/_sides", partition_by=["side"])
    for split in (TRAIN, TEST):
        partition_dir = f"{output_dir}/_sides/side={split}"
        make_folder(spark, partition_dir)
        move(spark, partition_dir, f"{output_dir}/{split}")
    write_json(spark, f"{output_dir}/schema.json", df.drop("side").schema.jsonValue())
