import shutil

import pytest

from jobforecast import cli
from jobforecast.sources.tables import load_table, read_input
from jobforecast.workflows.exports import Export
from jobforecast.workflows.feature_store import JobFeatureStore
from tests.support import assert_same_rows


@pytest.fixture
def run(spark, messy_dir, tmp_path):
    """Return a CLI runner that expands ``{data}`` (input tables) and ``{tmp}`` (writable dir)."""
    return lambda command: cli.main(
        command.format(data=messy_dir, tmp=tmp_path).split()
    )


def write_inputs(directory, label_fn):
    (directory / "extract.csv").write_text("applicationspaid,city,spend\n1,Hub,2.5\n")
    csv_rows = "".join(f"{label_fn(n)},{n},{10 * (n % 5)}\n" for n in range(100))
    (directory / "history.csv").write_text(f"applications,cpa,visits\n{csv_rows}")


@pytest.mark.parametrize(
    ("label", "status"), [(lambda n: n % 5, 0), (lambda n: n % 3, 3)]
)
def test_exit_status_reflects_quality_gate(run, tmp_path, label, status):
    write_inputs(tmp_path, label)
    history_args = "--history {tmp}/history.csv"
    assert (
        run(
            f"run-all --extract {{tmp}}/extract.csv {history_args} --output {{tmp}}/all"
        )
        == status
    )
    assert run(f"forecast linear {history_args} --output {{tmp}}/one") == status


def test_existing_output_and_missing_columns_are_usage_errors(
    spark, run, tmp_path, capsys
):
    write_inputs(tmp_path, abs)
    export_command = "export --extract {tmp}/extract.csv --output {tmp}/out"
    assert run(export_command) == 0
    for command, message in [
        (export_command, "already exists"),
        (f"{export_command}2 --indexed state", "missing"),
    ]:
        with pytest.raises(SystemExit, match="2"):
            run(command)
        assert message in capsys.readouterr().err
    assert run(f"{export_command} --indexed city --overwrite") == 0
    assert_same_rows(
        Export(spark, f"{tmp_path}/out").read().drop("side"), [("1", "2.5", 0)]
    )


def test_end_to_end_from_raw_tables_to_scored_jobs(spark, run, tmp_path):
    events_args = "--events {data}/ad_events.parquet"
    input_args = events_args + " --records {data}/job_records.parquet"
    assert run(f"extract paid {input_args} --output {{tmp}}/paid") == 0
    assert run(f"merge 1 {input_args} --output {{tmp}}/store") == 0
    extracted_count = read_input(spark, f"{tmp_path}/paid", multiline=True).count()
    assert JobFeatureStore(spark, f"{tmp_path}/store").read().count() == extracted_count

    assert (
        run("search-linear --history {tmp}/paid --output {tmp}/best --metric r2") == 0
    )
    run("forecast linear --history {tmp}/paid --output {tmp}/forecast")
    assert (
        run(
            f"score {events_args} --model {{tmp}}/forecast/model.json --output {{tmp}}/scored"
        )
        == 0
    )
    assert (
        not read_input(spark, f"{tmp_path}/scored").filter("prediction > 0").isEmpty()
    )

    paid_args = "{tmp}/paid --multiline"
    assert (
        run(
            f"forecast linear --history {paid_args} --output {{tmp}}/t --tune mae --max-rmse 0"
        )
        == 3
    )
    for model in ("best", "t"):
        output_path = f"{tmp_path}/by_{model}"
        assert (
            run(
                f"predict --rows {paid_args} --model {{tmp}}/{model} --output {output_path}"
            )
            == 0
        )
        assert (
            read_input(spark, output_path).dropna(subset="prediction").count()
            == extracted_count
        )


def test_stream_processes_available_data_and_stops(run, messy_dir, tmp_path):
    shutil.copytree(f"{messy_dir}/job_records.parquet", tmp_path / "in")
    assert run("stream job-dimension --inbox {tmp}/in --output {tmp}/out") == 0
    assert (tmp_path / "out/batch-00000000").is_dir()


def test_named_query_is_saved(spark, run, messy_dir, tmp_path):
    assert run("query scan_table --tables {data} --save {tmp}/out") == 0
    records_df = load_table(spark, messy_dir, "job_records")
    assert_same_rows(read_input(spark, f"{tmp_path}/out"), records_df)
    assert run("query fit_linear --tables {data} --output {tmp}/models") == 0
    assert (tmp_path / "models/feature_set_1.json").is_file()


def test_help_lists_queries(run, capsys):
    with pytest.raises(SystemExit, match="0"):
        run("query --help")
    assert "monthly_backtest" in capsys.readouterr().out
