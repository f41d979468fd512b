"""Feature sets (ordered lists of model inputs) and the preprocessing that produces them."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobforecast.operators.categories import (
    CATEGORIES,
    CategoryIndex,
    declare_nominal,
    nominal_size,
)
from jobforecast.operators.cleaning import (
    Label,
    cast_numeric,
    fill_missing,
    with_detailed_codes,
)
from jobforecast.operators.events import JOB_KEY
from jobforecast.operators.splits import filter_train_rows, with_split
from jobforecast.sources.folders import materialize, read_json, write_json
from jobforecast.sources.tables import require_columns

FeatureSets = Mapping[int, Sequence[str]]


def get_distinct_features(feature_sets: FeatureSets) -> list[str]:
    """Return the distinct features across all feature sets, in first-seen order."""
    return list(
        dict.fromkeys(name for names in feature_sets.values() for name in names)
    )


def get_categorical_features(features: Sequence[str]) -> list[str]:
    """Return the categorical features, which are index-encoded for model input."""
    return [name for name in features if name in CATEGORIES]


def prepare_model_input(
    history: DataFrame,
    label: Label,
    features: Sequence[str],
    rank_on_training: bool = False,
    dictionaries: str | None = None,
) -> DataFrame:
    """Convert string-typed history to labelled rows with numeric features and a train/test split.

    Numeric features are imputed and categorical features are encoded by frequency rank. Ranks are
    fitted on all labelled rows, or only on the training split if ``rank_on_training`` is set, and
    are written to the ``dictionaries`` path if provided. If there are no categorical features,
    this does not scan the data.
    """
    require_columns(history, features)
    categorical_cols = get_categorical_features(features)
    df = label.usable(
        with_split(history), [c for c in features if c not in categorical_cols]
    )
    return _encode_categories(df, categorical_cols, rank_on_training, dictionaries)[0]


def _encode_categories(
    df: DataFrame,
    columns: Sequence[str],
    rank_on_training: bool,
    path: str | None = None,
) -> tuple[DataFrame, CategoryIndex | None]:
    if not columns:
        return df, None
    if "onetcode" in columns:
        df = with_detailed_codes(df)
    index = CategoryIndex.fit(
        filter_train_rows(df) if rank_on_training else df, columns, path
    )
    return index.encode(df), index


@dataclass(frozen=True)
class ParsedHistory:
    """History that is read, cast and split once for reuse by multi-pass jobs.

    ``rows`` matches :func:`prepare_model_input`, pruned to the job ``keys``, label, features and
    split columns. ``rejected`` holds the unchanged input rows that have no valid label.
    """

    rows: DataFrame
    keys: Sequence[str]
    rejected: DataFrame
    categories: CategoryIndex | None

    @classmethod
    def of(
        cls,
        history: DataFrame,
        label: Label,
        features: Sequence[str],
        rank_on_training: bool = False,
    ) -> "ParsedHistory":
        """Materialize the required ``history`` columns in one scan and fit the category index."""
        require_columns(history, [label.name, *features])
        keys = [name for name in JOB_KEY if name in history.columns]
        categorical_cols = get_categorical_features(features)
        numeric_cols = [name for name in features if name not in categorical_cols]
        labelled = with_split(history).withColumn("_label", label.value())
        raw_row = F.when(F.col("_label").isNull(), F.struct(*history.columns)).alias(
            "_rejected"
        )
        projected = labelled.select(
            *keys, F.col("_label").alias(label.name), *features, "draw", "side", raw_row
        )
        parsed = materialize(
            fill_missing(cast_numeric(projected, numeric_cols), numeric_cols)
        )
        valid_rows = parsed.dropna(subset=label.name).drop("_rejected")
        encoded, index = _encode_categories(
            valid_rows, categorical_cols, rank_on_training
        )
        return cls(
            encoded,
            keys,
            parsed.filter(F.col(label.name).isNull()).select("_rejected.*"),
            index,
        )

    def save_dictionaries(self, model_dir: str) -> None:
        """Write the category dictionaries, if any, to ``<model_dir>/categories``."""
        if self.categories:
            self.categories.entries.write.parquet(f"{model_dir}/categories")


def assemble_features(
    df: DataFrame, features: Sequence[str], output_col: str
) -> DataFrame:
    """Assemble numeric and vector columns into one vector, in order. Nulls raise an error."""
    # VectorAssembler treats integer columns as continuous regardless of their metadata.
    double_cols = {
        name: f"_{name}_nominal" for name in features if nominal_size(df, name)
    }
    for name, double_col in double_cols.items():
        widened = df.withColumn(double_col, F.col(name).cast("double"))
        df = declare_nominal(widened, double_col, nominal_size(df, name))
    input_cols = [double_cols.get(name, name) for name in features]
    assembled = VectorAssembler(inputCols=input_cols, outputCol=output_col).transform(
        df
    )
    return assembled.drop(*double_cols.values())


@dataclass(frozen=True)
class FeatureEncoder:
    """A fitted transformer that adds a ``features_<n>`` vector column for each feature set n."""

    feature_sets: FeatureSets
    categories: CategoryIndex | None

    @classmethod
    def fit(cls, ads: DataFrame, feature_sets: FeatureSets) -> "FeatureEncoder":
        """Fit the category dictionaries required by the feature sets on cleaned ads."""
        categorical_cols = get_categorical_features(get_distinct_features(feature_sets))
        return cls(
            feature_sets,
            CategoryIndex.fit(ads, categorical_cols) if categorical_cols else None,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureEncoder":
        """Load an encoder written by :meth:`save`."""
        raw_sets = read_json(spark, f"{path}/feature_sets.json")
        feature_sets = {int(set_id): tuple(names) for set_id, names in raw_sets.items()}
        categorical_cols = get_categorical_features(get_distinct_features(feature_sets))
        index = (
            CategoryIndex.load(spark, f"{path}/categories")
            if categorical_cols
            else None
        )
        return cls(feature_sets, index)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the encoder to a new directory."""
        if self.categories:
            self.categories.entries.write.parquet(f"{path}/categories")
        write_json(spark, f"{path}/feature_sets.json", dict(self.feature_sets))

    def transform(self, ads: DataFrame) -> DataFrame:
        """Replace categories in cleaned ads with indices and add one vector per feature set."""
        df = self.categories.encode(ads) if self.categories else ads
        for set_id, features in self.feature_sets.items():
            df = assemble_features(df, features, f"features_{set_id}")
        return df


def label_cardinality(df: DataFrame, label: str) -> DataFrame:
    """Return one row with ``num_classes``: the maximum label + 1, so every count has a class."""
    return df.agg(
        F.coalesce(F.max(label).cast("long") + 1, F.lit(0)).alias("num_classes")
    )


def declare_label_classes(df: DataFrame, label: str) -> DataFrame:
    """Mark a count label as nominal. Without this metadata, MLlib allows at most 100 classes."""
    return declare_nominal(df, label, label_cardinality(df, label).first().num_classes)
