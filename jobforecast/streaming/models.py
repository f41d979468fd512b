"""Streaming model scoring and incremental refitting."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from jobforecast.models.linear import LinearModel
from jobforecast.models.moments import Moments, moment_aggregates
from jobforecast.operators.cleaning import (
    SPEND_LABEL,
    SPEND_MEASURES,
    cast_numeric,
    drop_incomplete_rows,
)
from jobforecast.sources.folders import (
    exists,
    list_names,
    publishing,
    read_json,
    write_json,
)
from jobforecast.sources.schemas import LEARNER_FIELDS
from jobforecast.sources.tables import create_local_dataframe
from jobforecast.streaming.arrivals import create_checkpointed_writer


@dataclass(frozen=True)
class AdScoring:
    """Streaming job that appends each ad and its predicted count to a table exactly once."""

    spark: SparkSession
    path: str
    model_path: str

    def start(
        self, df: DataFrame, trigger_interval: str | None = None
    ) -> list[StreamingQuery]:
        """Load the model and score a stream of ``LEARNER_FIELDS``. Missing features yield null."""
        model = LinearModel.load(self.spark, self.model_path)
        scored = model.score(cast_numeric(df, LEARNER_FIELDS))
        return [
            create_checkpointed_writer(scored, self.path, trigger_interval).start(
                self.path, "parquet"
            )
        ]

    def read(self) -> DataFrame:
        """Return all ads scored so far."""
        schema = ", ".join(f"{name} double" for name in (*LEARNER_FIELDS, "prediction"))
        return self.spark.read.schema(schema).parquet(self.path)


@dataclass(frozen=True)
class LinearRefit:
    """Streaming job that refits a least-squares model on all ads so far after each micro-batch.

    The streaming state is a single row of moments, so earlier batches are never reread.
    Each version is published as a directory containing ``model.json`` and ``report.json``.
    """

    spark: SparkSession
    path: str
    label: str = SPEND_LABEL.name
    features: Sequence[str] = SPEND_MEASURES

    def start(
        self, history: DataFrame, trigger_interval: str | None = None
    ) -> list[StreamingQuery]:
        """Refit from a stream of completed ads, using rows whose label and features are numeric."""
        columns = [*self.features, self.label]

        def publish_model(batch_df: DataFrame, batch_id: int) -> None:
            (row,) = batch_df.collect()
            self._publish(
                Moments.from_row(columns, row), f"{self.path}/version-{batch_id:08d}"
            )

        moments_df = drop_incomplete_rows(history, columns).agg(
            *moment_aggregates(columns)
        )
        writer = create_checkpointed_writer(moments_df, self.path, trigger_interval)
        return [writer.outputMode("complete").foreachBatch(publish_model).start()]

    def latest_version(self) -> str:
        """Return the directory of the latest model version."""
        versions = [
            name
            for name in list_names(self.spark, self.path)
            if name.startswith("version-")
        ]
        if not versions:
            raise FileNotFoundError(f"no model has been published to {self.path}")
        return f"{self.path}/{versions[-1]}"

    def read(self) -> DataFrame:
        """Return one row with the latest model's coefficients and training row count and RMSE."""
        version_dir = self.latest_version()
        model = LinearModel.load(self.spark, f"{version_dir}/model.json")
        report = read_json(self.spark, f"{version_dir}/report.json")
        coef_ddl = "".join(f"coef_{name} double, " for name in model.coefficients)
        return create_local_dataframe(
            self.spark,
            [
                (
                    report["row_count"],
                    model.intercept,
                    *model.coefficients.values(),
                    report["rmse"],
                )
            ],
            f"row_count long, intercept double, {coef_ddl}rmse double",
        )

    def _publish(self, moments: Moments, version_dir: str) -> None:
        if exists(self.spark, version_dir):
            return
        model = LinearModel.solve(moments, self.label, self.features)
        report = {"row_count": moments.count, "rmse": model.rmse(moments)}
        with publishing(self.spark, version_dir) as staging_dir:
            model.save(self.spark, f"{staging_dir}/model.json")
            write_json(self.spark, f"{staging_dir}/report.json", report)
