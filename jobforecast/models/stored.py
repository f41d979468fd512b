"""Score new data with a saved linear model, generalized linear model or random forest."""

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobforecast.models.forest import CountForest
from jobforecast.models.linear import LinearModel
from jobforecast.operators.categories import CategoryIndex
from jobforecast.operators.cleaning import (
    cast_numeric,
    fill_missing,
    with_detailed_codes,
)
from jobforecast.operators.features import get_categorical_features
from jobforecast.sources.folders import exists
from jobforecast.sources.tables import require_columns


@dataclass(frozen=True)
class StoredModel:
    """A saved model, including its feature names and fill value, paired with its category index."""

    model: LinearModel | CountForest
    categories: CategoryIndex | None

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "StoredModel":
        """Load from a forecast or search directory, or a JSON file in a multi-model directory."""
        if path.endswith(".json"):
            model_dir = posixpath.dirname(path)
            model = LinearModel.load(spark, path)
        elif exists(spark, f"{path}/model.json"):
            model_dir = path
            model = LinearModel.load(spark, f"{path}/model.json")
        elif exists(spark, f"{path}/model"):
            model_dir = path
            model = CountForest.load(spark, f"{path}/model")
        else:
            raise FileNotFoundError(f"{path} holds no model")
        if not get_categorical_features(model.features):
            return cls(model, None)
        return cls(
            model, CategoryIndex.load(spark, posixpath.join(model_dir, "categories"))
        )

    def score(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Score raw rows with a linear model's unrounded value or a forest's most probable count.

        Features may be strings or numbers. They are imputed and encoded as in training, but are
        returned unchanged, like all other columns. No label is required and no rows are dropped.
        """
        features = list(self.model.features)
        require_columns(df, features)
        categorical_cols = get_categorical_features(features)
        numeric_cols = [name for name in features if name not in categorical_cols]
        features_df = df.drop(output_col).select(F.struct("*").alias("_row"), *features)
        features_df = fill_missing(
            cast_numeric(features_df, numeric_cols), numeric_cols, self.model.fill
        )
        if "onetcode" in categorical_cols:
            features_df = with_detailed_codes(features_df)
        if categorical_cols:
            features_df = self.categories.encode(
                features_df, {name: name for name in categorical_cols}
            )
        is_linear = isinstance(self.model, LinearModel)
        scored_df = (
            self.model.score(features_df, rounded=False)
            if is_linear
            else self.model.score(features_df)
        )
        return scored_df.select("_row.*", F.col("prediction").alias(output_col))
