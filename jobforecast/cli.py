"""Job-ad analytics and application forecasting on Spark.

An input is a file or directory (Parquet, or CSV with a header), or table:<name> from the catalog.
The exit status is 3 when a quality gate fails, 2 for usage errors and 1 for any other error.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from jobforecast.models.metrics import TUNING_METRICS
from jobforecast.models.presets import LINEAR_PENALTIES, PRICE_AND_TRAFFIC
from jobforecast.models.tuning import SPEND_GRID, ForestGrid, LinearGrid
from jobforecast.operators import extraction
from jobforecast.operators.categories import CATEGORIES
from jobforecast.plans.catalog import named_queries
from jobforecast.session import get_session
from jobforecast.sources.csv_files import write_csv
from jobforecast.sources.folders import publishing, store
from jobforecast.sources.schemas import (
    AD_EVENTS,
    JOB_RECORDS,
    LEARNER_FIELDS,
    SPEND_HISTORY,
)
from jobforecast.sources.tables import MissingColumnError, conform_to_schema, read_input
from jobforecast.streaming.arrivals import (
    await_all,
    read_csv_stream,
    read_parquet_stream,
)
from jobforecast.streaming.landing import EventLanding
from jobforecast.streaming.models import AdScoring, LinearRefit
from jobforecast.streaming.tables import DailySourceCpa, JobDimension, JobFeatures
from jobforecast.workflows import current_jobs, exports, forecasts, release, searches
from jobforecast.workflows.feature_store import JobFeatureStore

EXIT_GATE_FAILED = 3

Command = Callable[[SparkSession, argparse.Namespace], int | None]

RAW_SCHEMAS = {"events": AD_EVENTS, "records": JOB_RECORDS}
EXTRACTS = {
    "features": extraction.job_features,
    "paid": extraction.paid_training_table,
    "spend": extraction.spend_training_table,
}
FORECASTS = {
    "linear": (forecasts.linear_forecast, LinearGrid),
    "forest": (forecasts.forest_forecast, ForestGrid),
}
PARQUET_STREAMS = {
    "landing": (EventLanding, AD_EVENTS),
    "daily-source-cpa": (DailySourceCpa, AD_EVENTS),
    "job-dimension": (JobDimension, JOB_RECORDS),
    "linear-refit": (LinearRefit, SPEND_HISTORY),
}


class UsageError(Exception):
    """Raised when command-line options are incompatible."""


def _read_input_option(
    spark: SparkSession, args: argparse.Namespace, option: str
) -> DataFrame:
    return read_input(spark, getattr(args, option), args.multiline)


def _read_typed_input(
    spark: SparkSession, args: argparse.Namespace, option: str
) -> DataFrame:
    """Read an input and cast it to its schema. Columns the job does not use may be missing."""
    df = _read_input_option(spark, args, option)
    schema = RAW_SCHEMAS[option]
    return conform_to_schema(
        df, StructType([field for field in schema if field.name in df.columns])
    )


def _read_raw_tables(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[DataFrame, DataFrame]:
    return _read_typed_input(spark, args, "events"), _read_typed_input(
        spark, args, "records"
    )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a directory of tables and show the first rows of the result."""
    query = named_queries()[args.name]
    accepts_output = "output" in inspect.signature(query).parameters
    if args.output and not accepts_output:
        raise UsageError(f"{args.name} stores nothing; use --save to keep its result")
    result = (
        query(spark, args.tables, args.output)
        if accepts_output
        else query(spark, args.tables)
    )
    (store(result, args.save) if args.save else result).show(args.rows, truncate=40)


def _run_extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Aggregate events and job records by job and write the result as CSV with a header."""
    with publishing(spark, args.output, args.overwrite) as staging_dir:
        write_csv(
            EXTRACTS[args.table](*_read_raw_tables(spark, args)),
            staging_dir,
            header=True,
        )


def _run_merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a numbered batch of events and job records into the feature store."""
    print(
        JobFeatureStore(spark, args.output).apply(
            args.batch, *_read_raw_tables(spark, args)
        )
    )


def _run_export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Split a spend extract into train and test directories of headerless CSV."""
    extract_df = _read_input_option(spark, args, "extract")
    exports.export_train_test(
        extract_df, args.output, args.indexed, overwrite=args.overwrite
    )


def _get_exit_code(forecast: forecasts.Forecast) -> int:
    print(forecast.report)
    return 0 if forecast.report.passed else EXIT_GATE_FAILED


def _run_forecast(spark: SparkSession, args: argparse.Namespace) -> int:
    """Fit, score and evaluate a model on paid-traffic history."""
    forecast_fn, grid_cls = FORECASTS[args.model]
    grid = grid_cls(metric=args.tune) if args.tune else None
    options = {"features": args.features, "max_rmse": args.max_rmse, "tune": grid}
    return _get_exit_code(
        forecast_fn(_read_input_option(spark, args, "history"), args.output, **options)
    )


def _run_tuned_forecast(spark: SparkSession, args: argparse.Namespace) -> int:
    """Tune, refit, score and evaluate a ridge model on spend history."""
    history_df = _read_input_option(spark, args, "history")
    grid = replace(SPEND_GRID, metric=args.metric)
    options = {"grid": grid, "max_rmse": args.max_rmse, "explain": args.explain}
    return _get_exit_code(
        forecasts.tuned_linear_forecast(history_df, args.output, **options)
    )


def _run_presplit_forecast(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit and evaluate a linear model on pre-split directories of headerless CSV."""
    forecasts.presplit_forecast(spark, args.train, args.test, args.output).show(
        vertical=True
    )


def _run_linear_search(spark: SparkSession, args: argparse.Namespace) -> None:
    """Cross-validate feature sets and ridge penalties, and save the best model."""
    grid = LinearGrid(penalties=args.penalties, metric=args.metric)
    searches.search_linear(
        _read_input_option(spark, args, "history"), args.output, grid=grid
    ).show(100)


def _run_glm_search(spark: SparkSession, args: argparse.Namespace) -> None:
    """Cross-validate Gaussian, Poisson and gamma GLMs, and save the best model."""
    grid = LinearGrid(penalties=args.penalties, metric=args.metric)
    scores_df = searches.search_glms(
        _read_input_option(spark, args, "history"), args.output, grid=grid
    )
    scores_df.sort(f"mean_{args.metric}", ascending=args.metric != "r2").show()


def _run_forest_search(spark: SparkSession, args: argparse.Namespace) -> None:
    """Cross-validate random forest feature sets and bin counts, and save the best model."""
    grid = ForestGrid(metric=args.metric)
    searches.search_forests(
        _read_input_option(spark, args, "history"), args.output, grid=grid
    ).show(100)


def _run_predict(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score new rows with a saved linear, generalized linear or random forest model."""
    current_jobs.score_rows(
        _read_input_option(spark, args, "rows"), {"prediction": args.model}, args.output
    )


def _run_score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Predict applications for each current job with a saved linear model."""
    current_jobs.score_jobs(
        _read_typed_input(spark, args, "events"), args.model, args.output
    )


def _run_all(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run the export and both forecasts. Reruns skip completed stages."""
    extract_df = _read_input_option(spark, args, "extract")
    history_df = _read_input_option(spark, args, "history")
    results = release.run_all_jobs(extract_df, history_df, args.output)
    print(*results, sep="\n")
    return (
        0
        if all(result.status == release.PASSED for result in results)
        else EXIT_GATE_FAILED
    )


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update a table or model as Parquet files arrive in a directory."""
    job_cls, schema = PARQUET_STREAMS[args.job]
    stream_df = read_parquet_stream(spark, args.inbox, schema)
    await_all(job_cls(spark, args.output).start(stream_df, args.every))


def _run_feature_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update job features as event files arrive in a directory."""
    job = JobFeatures(spark, args.output, _read_typed_input(spark, args, "records"))
    await_all(job.start(read_parquet_stream(spark, args.inbox, AD_EVENTS), args.every))


def _run_scoring_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score headerless CSV files with a saved model as they arrive in a directory."""
    job = AdScoring(spark, args.output, args.model)
    await_all(job.start(read_csv_stream(spark, args.inbox, LEARNER_FIELDS), args.every))


def _format_query_list() -> str:
    summaries = {
        name: inspect.getdoc(query).splitlines()[0]
        for name, query in named_queries().items()
    }
    return "\n".join(f"{name:27}{summary}" for name, summary in summaries.items())


def _build_parser() -> argparse.ArgumentParser:
    raw_formatter = argparse.RawDescriptionHelpFormatter
    parser = argparse.ArgumentParser(
        "jobforecast", description=__doc__, formatter_class=raw_formatter
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Command, *path_options: str
    ) -> argparse.ArgumentParser:
        help_text = handler.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(run=handler)
        for option in path_options:
            subparser.add_argument(f"--{option}", required=True, metavar="PATH")
        if {"events", "records", "extract", "history", "rows"} & set(path_options):
            subparser.add_argument(
                "--multiline", action="store_true", help="CSV fields span lines"
            )
        return subparser

    query_parser = add_command("query", _run_query, "tables")
    query_parser.epilog, query_parser.formatter_class = (
        _format_query_list(),
        raw_formatter,
    )
    query_parser.add_argument("name", choices=named_queries(), metavar="name")
    query_parser.add_argument(
        "--output", metavar="PATH", help="the folder for what the query stores"
    )
    query_parser.add_argument(
        "--save", metavar="PATH", help="also write the whole result as Parquet"
    )
    query_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )

    extract_parser = add_command("extract", _run_extract, "events", "records", "output")
    extract_parser.add_argument("table", choices=EXTRACTS)
    export_parser = add_command("export", _run_export, "extract", "output")
    export_parser.add_argument("--indexed", nargs="+", choices=CATEGORIES, default=())
    for command_parser in (extract_parser, export_parser):
        command_parser.add_argument("--overwrite", action="store_true")
    add_command("merge", _run_merge, "events", "records", "output").add_argument(
        "batch", type=int
    )

    forecast_parser = add_command("forecast", _run_forecast, "history", "output")
    forecast_parser.add_argument("model", choices=FORECASTS)
    feature_group = forecast_parser.add_mutually_exclusive_group()
    feature_group.add_argument("--features", nargs="+", default=PRICE_AND_TRAFFIC)
    feature_group.add_argument(
        "--tune", choices=TUNING_METRICS, help="choose the model by this metric"
    )
    tuned_parser = add_command(
        "tuned-forecast", _run_tuned_forecast, "history", "output"
    )
    tuned_parser.add_argument(
        "--explain", action="store_true", help="show what each feature adds"
    )
    for gated_parser in (forecast_parser, tuned_parser):
        gated_parser.add_argument(
            "--max-rmse", type=float, help="also fail unless RMSE is below this"
        )
    add_command("presplit-forecast", _run_presplit_forecast, "train", "test", "output")
    linear_parser = add_command(
        "search-linear", _run_linear_search, "history", "output"
    )
    glm_parser = add_command("search-glms", _run_glm_search, "history", "output")
    forest_parser = add_command(
        "search-forests", _run_forest_search, "history", "output"
    )
    for regularized_parser in (linear_parser, glm_parser):
        regularized_parser.add_argument(
            "--penalties", nargs="+", type=float, default=LINEAR_PENALTIES
        )
    for search_parser in (tuned_parser, linear_parser, glm_parser, forest_parser):
        search_parser.add_argument("--metric", choices=TUNING_METRICS, default="rmse")
    add_command("predict", _run_predict, "rows", "model", "output")
    add_command("score", _run_score, "events", "model", "output")
    add_command("run-all", _run_all, "extract", "history", "output")

    stream_parser = add_command("stream", _run_stream, "inbox", "output")
    stream_parser.add_argument("job", choices=PARQUET_STREAMS)
    features_parser = add_command(
        "stream-features", _run_feature_stream, "inbox", "records", "output"
    )
    scores_parser = add_command(
        "stream-scores", _run_scoring_stream, "inbox", "model", "output"
    )
    for streaming_job_parser in (stream_parser, features_parser, scores_parser):
        streaming_job_parser.add_argument(
            "--every", help="keep running, such as '5 minutes'; else catch up"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("jobforecast").setLevel(logging.INFO)
    try:
        return args.run(get_session(), args) or 0
    except (FileExistsError, MissingColumnError, UsageError) as error:
        parser.error(str(error))
