import pytest
from pyspark.sql import functions as F

from jobforecast.sources import folders
from jobforecast.sources.schemas import AD_EVENTS, JOB_RECORDS
from jobforecast.workflows.feature_store import JobFeatureStore, LoadReport
from tests.support import assert_same_rows, day, rows_read, create_dataframe


def make_event(jobid, applications, source="a"):
    return {
        "jobid": jobid,
        "clientid": "c",
        "medium": "CPA",
        "source": source,
        "applicationspaid": applications,
        "bestcost": 20000 * applications,
        "timestamp": day(9),
    }


def record(jobid, code=None, created=1):
    return {
        "jobid": jobid,
        "clientid": "c",
        "onetcode": code,
        "datecreatedclient": day(created),
    }


LOADS = {
    1: (
        [
            make_event("grows", 1),
            make_event("refunded", 2),
            make_event("early", 1),
            make_event("early", 3),
        ],
        [record("grows"), record("refunded")],
    ),
    2: ([make_event("grows", 1, "b"), make_event("refunded", -2)], [record("early")]),
    3: (
        [make_event("refunded", 5)],
        [record("grows", "new code"), record("early", created=3)],
    ),
}
EXPECTED_REPORTS = {
    1: LoadReport(1, inserted=2, early_events=2),
    2: LoadReport(2, inserted=1, updated=1, deleted=1),
    3: LoadReport(3, inserted=2, updated=1),
}
AFTER_SECOND_LOAD = [
    ("grows", "c", None, 2, None, 2, 8.0, 2.0, 2),
    ("early", "c", None, 1, None, 4, 8.0, 2.0, 2),
]
AFTER_THIRD_LOAD = [
    ("grows", "c", None, 2, None, 2, 8.0, 2.0, 2),
    ("grows", "c", "new code", 2, None, 2, 8.0, 2.0, 3),
    ("early", "c", None, 1, None, 4, 7.0, 2.0, 3),
    ("refunded", "c", None, 1, None, 5, 8.0, 2.0, 3),
]


def apply(spark, store_dir, batch_id):
    events, records = LOADS[batch_id]
    tables = create_dataframe(spark, AD_EVENTS, events), create_dataframe(
        spark, JOB_RECORDS, records
    )
    return JobFeatureStore(spark, str(store_dir)).apply(batch_id, *tables)


def test_loads_insert_update_and_delete_idempotently(spark, tmp_path):
    store = JobFeatureStore(spark, str(tmp_path))
    for batch_id in (1, 2, 2):
        assert apply(spark, tmp_path, batch_id) == EXPECTED_REPORTS[batch_id]
    assert_same_rows(store.read(), AFTER_SECOND_LOAD)
    for batch_id in (3, 1):
        assert apply(spark, tmp_path, batch_id) == EXPECTED_REPORTS[batch_id]
    assert_same_rows(store.read(), AFTER_THIRD_LOAD)


@pytest.mark.parametrize("step", ["traffic", "records", "features"])
def test_load_resumes_after_interruption(spark, tmp_path, monkeypatch, step):
    store = JobFeatureStore(spark, str(tmp_path))
    original_move = folders.move

    def fail_before_commit(spark, source, target):
        if f"/{step}/" in target:
            raise InterruptedError
        original_move(spark, source, target)

    apply(spark, tmp_path, 1)
    rows_before = store.read().collect()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(folders, "move", fail_before_commit)
        apply(spark, tmp_path, 2)
    assert_same_rows(store.read(), rows_before)
    if step != "traffic":
        with pytest.raises(ValueError, match="batch 2 was interrupted"):
            apply(spark, tmp_path, 3)
    assert apply(spark, tmp_path, 2) == EXPECTED_REPORTS[2]
    assert_same_rows(store.read(), AFTER_SECOND_LOAD)


def test_single_job_load_avoids_full_scan_of_large_store(spark, tmp_path, as_if_large):
    def replicate_for_jobs(count, schema, row):
        jobids = F.explode(F.sequence(F.lit(1), F.lit(count)).cast("array<string>"))
        return create_dataframe(spark, schema, [row]).withColumn("jobid", jobids)

    def make_batch(count):
        return replicate_for_jobs(
            count, AD_EVENTS, make_event("", 1)
        ), replicate_for_jobs(count, JOB_RECORDS, record(""))

    store = JobFeatureStore(spark, str(tmp_path))
    num_jobs = 40_000
    store.apply(1, *make_batch(num_jobs))
    with rows_read(spark) as read_counts:
        assert store.apply(2, *make_batch(1)) == LoadReport(2, updated=1)
    # Each of the three tables has eight files, only one of which contains the job.
    assert 0 < sum(read_counts) < 3 * num_jobs / 5
