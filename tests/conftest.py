import pytest
from pyspark.sql import SparkSession

from jobforecast.operators import lookups
from tests.messy_tables import generate_messy_tables, write_tables
from tests.support import sample_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with daylight saving, which must not affect results."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.driver.memory", "6g")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.sql.maxMetadataStringLength", "1000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # rows_read also looks up skipped stages, which Spark evicts first at this limit.
        .config("spark.ui.retainedStages", "100000")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("messy"), generate_messy_tables(), files=3
    )


@pytest.fixture(scope="session", params=["messy", "sf0.01"])
def data_dir(request, messy_dir) -> str:
    return messy_dir if request.param == "messy" else sample_dir(request.param)


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Disable broadcast joins and partition coalescing to exercise the large-table code paths."""
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", -1)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
