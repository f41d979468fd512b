"""Verify that streaming jobs process each row exactly once across failures and restarts."""

import os
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from jobforecast.models.linear import LinearModel
from jobforecast.sources import folders
from jobforecast.sources.schemas import (
    AD_EVENTS,
    JOB_RECORDS,
    LEARNER_FIELDS,
    SPEND_HISTORY,
)
from jobforecast.streaming.arrivals import (
    await_all,
    split_by_load_time,
    read_csv_stream,
    read_parquet_stream,
    replay_deliveries,
)
from jobforecast.streaming.landing import EventLanding
from jobforecast.streaming.models import AdScoring, LinearRefit
from jobforecast.streaming.tables import DailySourceCpa, JobDimension, JobFeatures
from tests.support import assert_same_rows, day, create_dataframe

JOB = {"jobid": "j", "clientid": "c"}


def make_event(day_of_month, applications, **overrides):
    metrics = {"applicationspaid": applications, "bestcost": 30000 * applications}
    return JOB | {"medium": "CPA", "timestamp": day(day_of_month)} | metrics | overrides


def append_input_batch(df, input_dir):
    df.coalesce(1).write.parquet(input_dir, mode="append")


@pytest.fixture
def feed(spark, tmp_path):
    """Return a helper that appends any given rows and runs the job on all available input."""

    def run_job(job, schema, rows=()):
        if rows:
            append_input_batch(create_dataframe(spark, schema, rows), f"{tmp_path}/in")
        await_all(job.start(read_parquet_stream(spark, f"{tmp_path}/in", schema)))

    return run_job


def remove_checkpoint_commit(root_dir, batch_id):
    """Delete a batch's checkpoint commit files to simulate a crash just after the sink write."""
    commit_files = list(root_dir.glob(f"**/_checkpoint/commits/*{batch_id}*"))
    assert commit_files
    for commit_file in commit_files:
        commit_file.unlink()


def test_late_event_updates_only_its_event_date(spark, tmp_path, feed):
    job = DailySourceCpa(spark, f"{tmp_path}/out")
    feed(job, AD_EVENTS, [make_event(1, 1, loadedat=day(2)), make_event(2, 1)])
    feed(job, AD_EVENTS, [make_event(1, 2, loadedat=day(30))])
    updated_row = (date(2024, 1, 1), None, 0, 3, 9.0, 3.0, 1)
    assert_same_rows(job.table.changes(1), [updated_row])
    assert_same_rows(
        job.read(), [updated_row, (date(2024, 1, 2), None, 0, 1, 3.0, 3.0, 0)]
    )


def test_replay_creates_one_micro_batch_per_delivery_in_arrival_order(spark, tmp_path):
    job = JobDimension(spark, f"{tmp_path}/out")
    input_dir = f"{tmp_path}/in"
    load_times = {"last": day(31), "first": day(1), "unknown": None, "second": day(11)}
    records = create_dataframe(
        spark, JOB_RECORDS, [{"jobid": k, "loadedat": v} for k, v in load_times.items()]
    )
    deliveries = split_by_load_time(records)
    replay_deliveries(
        deliveries,
        input_dir,
        lambda: job.start(read_parquet_stream(spark, input_dir, JOB_RECORDS)),
    )
    batches = [
        {row.jobid for row in job.table.changes(batch_id).collect()}
        for batch_id in job.table.batches()
    ]
    assert batches == [{"first", "unknown"}, {"second"}, {"last"}]


def test_file_with_old_modification_time_is_processed(spark, tmp_path, feed):
    job = JobDimension(spark, f"{tmp_path}/out")
    feed(job, JOB_RECORDS, [JOB])
    append_input_batch(
        create_dataframe(spark, JOB_RECORDS, [JOB]), f"{tmp_path}/in/old"
    )
    for file in (tmp_path / "in/old").iterdir():
        os.utime(file, (day(1).timestamp(),) * 2)
    feed(job, JOB_RECORDS)
    assert job.read().first().record_count == 2


def test_table_recovers_from_failures_before_and_after_commit(
    spark, tmp_path, feed, monkeypatch
):
    def simulate_failure(*_):
        raise InterruptedError

    job = JobDimension(spark, f"{tmp_path}/out")
    feed(job, JOB_RECORDS, [JOB | {"state": "TX"}])
    append_input_batch(
        create_dataframe(spark, JOB_RECORDS, [JOB | {"state": "CA"}]), f"{tmp_path}/in"
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(folders, "move", simulate_failure)
        feed(job, JOB_RECORDS)
    assert_same_rows(job.read(), [("j", "c", None, 1, "TX", None)])

    feed(job, JOB_RECORDS)
    remove_checkpoint_commit(tmp_path, 1)
    feed(job, JOB_RECORDS, [JOB | {"state": "NY"}, {}])
    expected = [
        ("j", "c", None, 3, "CA, NY, TX", None),
        (None, None, None, 1, "", None),
    ]
    assert_same_rows(job.read(), expected)


def test_feature_row_is_deleted_and_reinserted_as_application_count_changes(
    spark, tmp_path, feed
):
    records = create_dataframe(
        spark, JOB_RECORDS, [JOB | {"datecreatedclient": day(1)}]
    )
    job = JobFeatures(spark, f"{tmp_path}/out", records)
    feed(job, AD_EVENTS, [make_event(3, 2, source="a")])
    assert_same_rows(job.read(), [("j", "c", None, 1, None, 2, 2.0, 3.0)])
    feed(job, AD_EVENTS, [make_event(9, -2, source="b")])
    assert job.read().isEmpty()
    feed(job, AD_EVENTS, [make_event(2, 1, source="a")])
    assert_same_rows(job.read(), [("j", "c", None, 2, None, 1, 8.0, 3.0)])


def test_events_are_ingested_unchanged_exactly_once(spark, tmp_path, feed):
    job = EventLanding(spark, f"{tmp_path}/out")
    valid_events = [
        make_event(1, 1),
        make_event(1, 1),
        make_event(2, 1, jobid=" "),
        make_event(3, 1, timestamp=None),
    ]
    feed(job, AD_EVENTS, [*valid_events[:3], make_event(1, 1, jobid="", clientid=None)])
    remove_checkpoint_commit(tmp_path, 0)
    feed(job, AD_EVENTS, [valid_events[3], make_event(1, 1, clientid=None)])
    assert_same_rows(
        job.landed().drop("event_date"),
        create_dataframe(spark, AD_EVENTS, valid_events),
    )
    assert_same_rows(
        job.quarantined().select("outcome"), [("no_jobid",), ("no_clientid",)]
    )
    assert (tmp_path / "out/events/event_date=2024-01-02").is_dir()


def test_running_query_processes_new_files(spark, tmp_path):
    job = DailySourceCpa(spark, f"{tmp_path}/out")
    events = create_dataframe(spark, AD_EVENTS, [make_event(1, 1)])
    (tmp_path / "in").mkdir()
    (query,) = job.start(
        read_parquet_stream(spark, f"{tmp_path}/in", AD_EVENTS), "100 milliseconds"
    )
    try:
        for expected_count in (1, 2):
            append_input_batch(events, f"{tmp_path}/in")
            query.processAllAvailable()
            assert job.read().first().applications == expected_count
    finally:
        query.stop()


def test_ads_are_scored_exactly_once(spark, tmp_path):
    LinearModel("applications_paid", -1.0, {"spend": 0.5}).save(
        spark, f"{tmp_path}/model.json"
    )
    job = AdScoring(spark, f"{tmp_path}/out", f"{tmp_path}/model.json")
    (tmp_path / "in").mkdir()
    for batch_id, csv_text in enumerate(
        ["3,7,1,1\n3,7,1,1\n\n", ',"0",1,1\n3,n/a,1,1\n']
    ):
        (tmp_path / "in" / f"{batch_id}.csv").write_text(csv_text)
        await_all(job.start(read_csv_stream(spark, f"{tmp_path}/in", LEARNER_FIELDS)))
        remove_checkpoint_commit(tmp_path, batch_id)
    expected = [(3.0, 7.0, 3.0), (3.0, 7.0, 3.0), (None, 0.0, 0.0), (3.0, None, None)]
    assert_same_rows(
        job.read().select("applications_paid", "spend", "prediction"), expected
    )


def test_model_is_refit_incrementally_without_processed_files(spark, tmp_path, feed):
    def make_ads(*points):
        return [{"spend": spend, "applicationspaid": label} for spend, label in points]

    job = LinearRefit(spark, f"{tmp_path}/out", features=["spend"])
    feed(job, SPEND_HISTORY, make_ads(("0", "0"), ("1", "1"), ("n/a", "9")))
    assert_same_rows(job.read(), [(2, 0.0, 1.0, 0.0)])
    for processed_file in (tmp_path / "in").glob("*.parquet"):
        processed_file.unlink()
    feed(job, SPEND_HISTORY, make_ads(("0", "2"), ("1", "3")))
    remove_checkpoint_commit(tmp_path, 1)
    feed(job, SPEND_HISTORY)
    assert_same_rows(job.read(), [(4, 1.0, 1.0, 1.0)])


def test_stateful_jobs_use_rocksdb_state_store_by_default(spark, tmp_path):
    records = create_dataframe(spark, JOB_RECORDS, [JOB])
    events = create_dataframe(spark, AD_EVENTS, [make_event(1, 1)])
    jobs = {
        "features": (JobFeatures(spark, f"{tmp_path}/a", records), events),
        "dimension": (JobDimension(spark, f"{tmp_path}/b"), records),
    }
    for input_dir, (job, df) in jobs.items():
        assert (
            spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
        )
        append_input_batch(df, f"{tmp_path}/{input_dir}")
        (query,) = job.start(
            read_parquet_stream(spark, f"{tmp_path}/{input_dir}", df.schema)
        )
        await_all([query])
        assert (
            "rocksdbSstFileSize"
            in query.recentProgress[0].stateOperators[0].customMetrics
        )
