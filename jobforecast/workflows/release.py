"""Resumable pipeline that runs the export and both forecasts, stopping if a quality gate fails."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from jobforecast.sources.folders import exists
from jobforecast.workflows.exports import Export, export_train_test
from jobforecast.workflows.forecasts import Forecast, forest_forecast, linear_forecast

PASSED = "passed"
FAILED = "failed"
SKIPPED = "skipped"


@dataclass(frozen=True)
class StageResult:
    """The result of one pipeline stage. ``r2`` is only set for forecast stages."""

    stage: str
    stage_no: int
    row_count: int | None = None
    r2: float | None = None
    status: str = SKIPPED


def run_all_jobs(
    spend_extract: DataFrame, paid_history: DataFrame, output: str
) -> list[StageResult]:
    """Run the stages in order, writing to ``<output>/<stage>`` and skipping any after a failure.

    A stage's directory is published only on completion, so rerunning with the same ``output``
    reuses completed stages and restarts an interrupted stage from scratch.
    """
    stages = {
        "export_train_test": partial(_run_export_stage, spend_extract),
        "linear_forecast": partial(_run_forecast_stage, linear_forecast, paid_history),
        "forest_forecast": partial(_run_forecast_stage, forest_forecast, paid_history),
    }
    results = []
    for stage_no, (stage, run_stage) in enumerate(stages.items(), start=1):
        upstream_passed = all(result.status == PASSED for result in results)
        outcome = run_stage(f"{output}/{stage}") if upstream_passed else ()
        results.append(StageResult(stage, stage_no, *outcome))
    return results


def _run_export_stage(extract: DataFrame, folder: str) -> tuple[int, None, str]:
    if not exists(extract.sparkSession, folder):
        export_train_test(extract, folder)
    return Export(extract.sparkSession, folder).read().count(), None, PASSED


def _run_forecast_stage(
    forecast: Callable[[DataFrame, str], Forecast], history: DataFrame, folder: str
) -> tuple[int, float | None, str]:
    if not exists(history.sparkSession, folder):
        forecast(history, folder)
    report = Forecast(history.sparkSession, folder).report
    return report.row_count, report.r2, PASSED if report.passed else FAILED
