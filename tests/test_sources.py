import csv
from datetime import datetime
from itertools import product
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from jobforecast.sources import csv_files, folders
from jobforecast.sources.batch_tables import DELETED, BatchTable, keep_latest
from jobforecast.sources.line_archives import restore_with_header
from jobforecast.sources.schemas import AD_EVENTS, JOB_RECORDS, LINE_ARCHIVE
from jobforecast.sources.tables import (
    MissingColumnError,
    conform_to_schema,
    load_table,
    read_input,
    create_local_dataframe,
)
from tests.support import assert_same_rows, create_dataframe, collect_tuples


def test_load_table_raises_on_missing_column(spark, tmp_path):
    create_dataframe(spark, AD_EVENTS, [{}]).drop("bestcost").write.parquet(
        f"{tmp_path}/ad_events.parquet"
    )
    with pytest.raises(MissingColumnError, match="bestcost"):
        load_table(spark, str(tmp_path), "ad_events")


def test_timezone_aware_timestamps_are_read_as_utc(spark):
    tz_aware_timestamp = F.timestamp_seconds(F.lit(60))
    records = create_dataframe(spark, JOB_RECORDS, [{}]).withColumn(
        "loadedat", tz_aware_timestamp
    )
    assert conform_to_schema(records, JOB_RECORDS).first().loadedat == datetime(
        1970, 1, 1, 0, 1
    )


def test_read_input_supports_catalog_table_parquet_and_csv(spark, tmp_path):
    df = create_local_dataframe(
        spark, [(" 1 ", 'say "a,\nb"\\'), (None, "#")], "x string, y string"
    )
    df.createOrReplaceTempView("some_input")
    df.write.parquet(f"{tmp_path}/columns")
    csv_files.write_csv(df, f"{tmp_path}/text", header=True)
    for location in ("table:some_input", f"{tmp_path}/columns", f"{tmp_path}/text"):
        assert_same_rows(read_input(spark, location, multiline=True), df)


@pytest.mark.parametrize(("multiline", "count"), [(True, 2), (False, 3)])
def test_success_marker_does_not_affect_csv_parsing(spark, tmp_path, multiline, count):
    (tmp_path / "a.csv").write_text('x,y\n1,"two\nlines"\n3,4\n')
    rows_without_marker = collect_tuples(read_input(spark, str(tmp_path), multiline))
    (tmp_path / "_SUCCESS").touch()
    assert (
        collect_tuples(read_input(spark, str(tmp_path), multiline))
        == rows_without_marker
    )
    assert len(rows_without_marker) == count


def test_thousands_of_extra_csv_fields_are_ignored(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n1,2" + ",surplus" * 21_000 + "\n")
    assert collect_tuples(read_input(spark, str(tmp_path))) == [("1", "2")]
    assert collect_tuples(
        csv_files.read_csv_positional(spark, str(tmp_path), ["a"])
    ) == [("x",), ("1",)]


def test_csv_parsing_preserves_field_text(spark, tmp_path):
    # Synthetic records covering quotes, missing and extra fields, and a blank line.
    (tmp_path / "a.csv").write_text('x,y\n"a ""b"", c", NaN \n\n"",\\N\nshort\n1,2,3\n')
    expected = [('a "b", c', " NaN "), (None, "\\N"), ("short", None), ("1", "2")]
    assert collect_tuples(read_input(spark, f"{tmp_path}/*.csv")) == expected


def test_unselected_quoted_fields_do_not_corrupt_selected_columns(spark, tmp_path):
    # Synthetic fields consisting mostly of quotes and commas.
    records = list(product(['"', ",", '",', ',"', '"",a', "a", None], repeat=3))
    with open(tmp_path / "a.csv", "w", newline="") as file:
        csv.writer(file).writerows([("x", "y", "z"), *records])
    expected = [record[2:] for record in records]
    assert (
        collect_tuples(csv_files.read_csv_header(spark, str(tmp_path)).select("z"))
        == expected
    )
    positional_df = csv_files.read_csv_positional(spark, str(tmp_path), ["x", "y", "z"])
    assert collect_tuples(positional_df.select("z")) == [("z",), *expected]


def test_csv_files_with_mismatched_headers_are_rejected(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n1,2\n")
    (tmp_path / "b.csv").write_text("y,x\n2,1\n")
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        csv_files.read_csv_header(spark, str(tmp_path)).collect()


def test_write_csv_does_not_overwrite_existing_path(spark, tmp_path):
    with pytest.raises(AnalysisException, match="already exists"):
        csv_files.write_csv(spark.range(1), str(tmp_path))


def test_single_archived_file_is_restored_in_parallel(spark, tmp_path):
    lines = [("a.csv", 1, "x")] + [("a.csv", n, str(n)) for n in range(2, 40)]
    archive_df = create_local_dataframe(spark, lines, LINE_ARCHIVE.toDDL()).repartition(
        5
    )
    restored_df = csv_files.read_csv_header(
        spark, restore_with_header(archive_df, f"{tmp_path}/out")
    )
    assert len(restored_df.inputFiles()) == 5
    assert_same_rows(restored_df, [(str(n),) for n in range(2, 40)])


def test_archive_with_mismatched_headers_is_rejected(spark, tmp_path):
    archive_df = create_local_dataframe(
        spark, [("a.csv", 1, "x"), ("b.csv", 1, "y")], LINE_ARCHIVE.toDDL()
    )
    with pytest.raises(ValueError, match="same header"):
        restore_with_header(archive_df, f"{tmp_path}/out")


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = folders.materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.get_shared_root(SimpleNamespace(sparkContext=sc, conf={}))


def test_output_is_published_or_overwritten_only_on_success(spark, tmp_path):
    def publish(version, overwrite=False, fail=False):
        with folders.publishing(spark, f"{tmp_path}/out", overwrite) as staging_dir:
            folders.write_json(spark, f"{staging_dir}/data.json", {"version": version})
            if fail:
                raise InterruptedError

    with pytest.raises(InterruptedError):
        publish(0, fail=True)
    assert not (tmp_path / "out").exists()
    publish(1)
    with pytest.raises(FileExistsError):
        publish(2)
    with pytest.raises(InterruptedError):
        publish(3, overwrite=True, fail=True)
    assert folders.read_json(spark, f"{tmp_path}/out/data.json") == {"version": 1}

    publish(4, overwrite=True)
    (backup_dir,) = tmp_path.glob("_replaced-out-*")
    assert folders.read_json(spark, f"{tmp_path}/out/data.json") == {"version": 4}
    assert folders.read_json(spark, f"{backup_dir}/data.json") == {"version": 1}


def test_batch_table_upserts_and_deletes_across_snapshots(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), keep_latest(["key"]), snapshot_every=2)
    batches = [
        {"a": 1, None: 1},
        {"b": 2},
        {"a": None},
        {None: 4},
        {},
        {"a": 6, "b": None},
    ]
    expected, history = {}, []
    for batch_id, changes in enumerate(batches):
        rows = [(key, value, value is None) for key, value in changes.items()]
        batch_df = create_local_dataframe(
            spark, rows, f"key string, value int, {DELETED} boolean"
        )
        assert table.commit(batch_id, batch_df)
        assert not table.commit(batch_id, batch_df.limit(0))
        expected |= changes
        history.append([item for item in expected.items() if item[1] is not None])
    for batch_id, rows in enumerate(history):
        assert_same_rows(table.read(as_of=batch_id), rows)
    assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) == 2


def test_batch_table_rejects_out_of_order_batch(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), keep_latest(["id"]))
    table.commit(3, spark.range(1))
    with pytest.raises(ValueError, match="out of order"):
        table.commit(2, spark.range(1))
