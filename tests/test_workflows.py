import csv
import math
from collections import Counter

import pytest

from jobforecast.plans import extraction, files, forests, linear, preparation, tuning
from jobforecast.sources.folders import read_json
from jobforecast.sources.tables import load_table, read_input, create_local_dataframe
from jobforecast.workflows import exports, forecasts, release
from tests import brute_force as plain
from tests.support import assert_same_rows, collect_multiset


def trimmed_measures(record):
    return tuple((record[col_idx] or "").strip() or None for col_idx in (0, 3, 4, 6))


def test_export_writes_each_record_once_without_header(spark, data_dir, tmp_path):
    records = plain.read_csv_records(data_dir, "spend_csv_lines", 7, skip_header=True)
    expected = Counter(map(trimmed_measures, records))
    exported_df = files.export_train_test(spark, data_dir, f"{tmp_path}/out")
    assert collect_multiset(exported_df.drop("side")) == expected

    def read_split(split):
        texts = (part.read_text() for part in (tmp_path / "out" / split).glob("*.csv"))
        rows = csv.reader(line for text in texts for line in text.splitlines())
        return Counter(tuple(field or None for field in row) for row in rows)

    assert read_split("train") + read_split("test") == expected
    assert abs(read_split("train").total() - 0.7 * len(records)) <= 2 * math.sqrt(
        len(records)
    )


def test_indexed_export(spark, data_dir):
    records = plain.read_csv_records(data_dir, "spend_csv_lines", 7, skip_header=True)

    def index_by_frequency(col_idx):
        counts = Counter(
            record[col_idx] for record in records if record[col_idx] is not None
        )
        ranks = {
            v: n for n, v in enumerate(sorted(counts, key=lambda v: (-counts[v], v)))
        }
        return [ranks.get(record[col_idx], len(ranks)) for record in records]

    rows = zip(records, index_by_frequency(1), index_by_frequency(5), strict=True)
    expected = [(*trimmed_measures(record), city, code) for record, city, code in rows]
    assert_same_rows(files.export_indexed(spark, data_dir).drop("side"), expected)


def test_export_splits_duplicate_rows_and_puts_label_first(spark, tmp_path):
    extract_df = create_local_dataframe(
        spark, [("9.5", "1")] * 900, "spend string, applicationspaid string"
    )
    row_counts = collect_multiset(
        exports.export_train_test(extract_df, f"{tmp_path}/out").read()
    )
    assert row_counts.total() == 900
    assert row_counts["train", "1", "9.5"] == pytest.approx(630, abs=60)


@pytest.mark.parametrize(
    "export",
    [files.export_train_test, files.export_indexed, files.events_to_learner_files],
)
def test_export_requires_overwrite_to_replace_output(
    spark, messy_dir, tmp_path, export
):
    initial_rows = collect_multiset(
        export(spark, messy_dir, f"{tmp_path}/out").drop("side")
    )
    with pytest.raises(FileExistsError):
        export(spark, messy_dir, f"{tmp_path}/out")
    rerun_df = export(spark, messy_dir, f"{tmp_path}/out", overwrite=True)
    assert collect_multiset(rerun_df.drop("side")) == initial_rows


def test_presplit_forecast_reads_exported_train_test_files(spark, messy_dir, tmp_path):
    exported_df = files.events_to_learner_files(spark, messy_dir, f"{tmp_path}/a")
    split_counts = collect_multiset(exported_df.select("side"))
    paths = (f"{tmp_path}/a/train", f"{tmp_path}/a/test", f"{tmp_path}/b")
    result = forecasts.presplit_forecast(spark, *paths).first()
    assert result[:3] == (split_counts["train",], split_counts["test",], 0)


def test_forecasts_accept_training_tables_written_as_csv(spark, messy_dir, tmp_path):
    paid_df = extraction.paid_training_table(
        spark, messy_dir, f"{tmp_path}/paid_history.csv"
    )
    expected = forecasts.linear_forecast(paid_df.replace("", None), f"{tmp_path}/paid")
    assert_same_rows(linear.linear_forecast(spark, str(tmp_path)), expected.predictions)
    assert (
        tuning.compare_feature_sets(spark, str(tmp_path)).where("is_best").count() == 1
    )

    spend_df = extraction.spend_training_table(
        spark, messy_dir, f"{tmp_path}/spend_history.csv"
    )
    expected = forecasts.tuned_linear_forecast(
        spend_df.replace("", None), f"{tmp_path}/spend"
    )
    assert_same_rows(
        tuning.tuned_linear_forecast(spark, str(tmp_path)), expected.predictions
    )


def test_forecast_accepts_feature_table_without_job_keys(spark, messy_dir, tmp_path):
    features_df = extraction.job_features(spark, messy_dir, f"{tmp_path}/features")
    written_df = read_input(spark, f"{tmp_path}/features", multiline=True)
    assert (written_df.columns, written_df.count()) == (
        features_df.columns,
        features_df.count(),
    )
    forecast = forecasts.linear_forecast(written_df, f"{tmp_path}/out")
    assert forecast.predictions.columns == [
        "applications",
        "cpa",
        "visits",
        "prediction",
    ]
    assert 0 < forecast.report.row_count < features_df.count()


@pytest.mark.parametrize("table", ["paid_history", "spend_history"])
def test_cleaning_quarantines_and_counts_unlabelled_rows(
    spark, messy_dir, tmp_path, table
):
    cleaned_df = getattr(preparation, f"clean_{table}")(
        spark, messy_dir, f"{tmp_path}/out"
    )
    history_df = load_table(spark, messy_dir, table)
    rejected_df = read_input(spark, f"{tmp_path}/out/rejected")
    assert collect_multiset(rejected_df) <= collect_multiset(history_df)
    assert rejected_df.count() == history_df.count() - cleaned_df.count() > 0
    assert read_json(spark, f"{tmp_path}/out/report.json") == {
        "rejected_rows": rejected_df.count()
    }


@pytest.mark.parametrize("query", [linear.linear_forecast, linear.events_to_forecast])
def test_report_matches_predictions_even_if_quality_gate_fails(
    spark, data_dir, tmp_path, query
):
    pdf = query(spark, data_dir, f"{tmp_path}/out").toPandas()
    report = forecasts.Forecast(spark, f"{tmp_path}/out").report
    mse = ((pdf.prediction - pdf.applications) ** 2).mean()
    r2 = 1 - mse / pdf.applications.var(ddof=0)
    assert (report.row_count, report.rmse, report.r2) == pytest.approx(
        (len(pdf), mse**0.5, r2)
    )
    assert report.passed == (r2 > 0.75)


def create_release_inputs(spark, label_fn):
    extract_df = create_local_dataframe(
        spark, [("1", "2")] * 10, "applicationspaid string, spend string"
    )
    ad_rows = [(f"J{n}", "C", label_fn(n), n % 7, 10 * (n % 5)) for n in range(200)]
    schema = "jobid string, clientid string, applications int, cpa int, visits int"
    return extract_df, create_local_dataframe(spark, ad_rows, schema)


def test_failed_quality_gate_skips_downstream_stages(spark, tmp_path):
    results = release.run_all_jobs(
        *create_release_inputs(spark, lambda n: n % 3), str(tmp_path)
    )
    assert [result.status for result in results] == ["passed", "failed", "skipped"]
    assert (results[2].row_count, results[2].r2) == (None, None)
    assert not (tmp_path / "forest_forecast").exists()


def test_restart_reuses_completed_stages_and_reruns_interrupted_stage(
    spark, tmp_path, monkeypatch
):
    inputs = create_release_inputs(spark, lambda n: 4 * (n % 5) + n % 3)
    expected = release.run_all_jobs(*inputs, f"{tmp_path}/unbroken")
    assert [result.status for result in expected] == ["passed"] * 3

    write_predictions = forecasts.write_predictions

    def interrupt_after_forest_write(output_dir, *args):
        write_predictions(output_dir, *args)
        if "forest_forecast" in output_dir:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(forecasts, "write_predictions", interrupt_after_forest_write)
        release.run_all_jobs(*inputs, f"{tmp_path}/broken")
    completed_paths = set((tmp_path / "broken").glob("[el]*/**/*"))
    assert release.run_all_jobs(*inputs, f"{tmp_path}/broken") == expected
    assert set((tmp_path / "broken").glob("[el]*/**/*")) == completed_paths


def test_run_all_jobs_reports_stage_names_and_row_counts(spark, data_dir):
    stages = [files.export_train_test, linear.linear_forecast, forests.forest_forecast]
    results = files.run_all_jobs(spark, data_dir).orderBy("stage_no").collect()
    assert [result.stage for result in results] == [stage.__name__ for stage in stages]
    for result, stage in zip(results, stages, strict=True):
        if result.status != "skipped":
            assert result.row_count == stage(spark, data_dir).count()
