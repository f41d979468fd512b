"""Test query plans and partitioning behavior that affect scalability on large clusters."""

import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from jobforecast.models.presets import SPEND_PENALTIES
from jobforecast.models.tuning import LinearGrid
from jobforecast.operators.cleaning import SPEND_LABEL
from jobforecast.operators.extraction import job_features
from jobforecast.operators.features import prepare_model_input
from jobforecast.operators.lookups import Lookup, join_lookups
from jobforecast.operators.ordering import exact_median, with_running_totals
from jobforecast.plans import evaluation, preparation, traffic
from jobforecast.sources.tables import load_events_and_records, load_table
from tests.support import assert_same_rows, collect_multiset, get_executed_plan


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where a third of the keys are 0 and another third are null."""
    bucket = F.col("id") % 3
    key = F.when(bucket == 0, 0).when(bucket == 1, F.col("id"))
    return spark.range(300_000, numPartitions=64).select(key.alias("key"))


def create_doubled_key_lookup(spark):
    return Lookup.of(
        spark.range(100_000).selectExpr("id AS key", "2 * id AS twice"), ["key"]
    )


def test_small_lookup_is_broadcast(spark, skewed):
    assert "BroadcastHashJoin" in get_executed_plan(
        join_lookups(skewed.limit(9), create_doubled_key_lookup(spark))
    )


def test_large_lookup_distributes_hot_keys_across_partitions(
    spark, skewed, as_if_large
):
    joined = (
        join_lookups(skewed, create_doubled_key_lookup(spark))
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    assert len(joined) == 300_000
    pd.testing.assert_series_equal(
        joined.twice, 2 * joined.key.where(joined.key < 100_000), check_names=False
    )
    for hot_key_rows in (joined[joined.key == 0], joined[joined.key.isna()]):
        assert hot_key_rows.task.value_counts(normalize=True).max() < 0.3


def test_running_totals_span_partitions_of_large_group(spark, as_if_large):
    group = F.when(F.col("id") % 10 == 0, "small").alias("group")
    df = spark.range(3000).select(group, "id", (F.col("id") % 4 + 1).alias("n"))
    totals_df = with_running_totals(df, ["group"], ["id"], ["n"])
    actual = totals_df.toPandas().sort_values("id")
    weights = actual.groupby("group", dropna=False).n
    assert list(actual.n_before) == list(weights.cumsum() - actual.n)
    assert list(actual.n_total) == list(weights.transform("sum"))
    assert_same_rows(
        totals_df.groupBy("group").agg(exact_median("id", "n")),
        df.groupBy("group").agg(F.percentile("id", 0.5, F.col("n"))),
    )
    slice_ids_df = spark.read.parquet(*totals_df.inputFiles()).select("_slice")
    assert max(collect_multiset(slice_ids_df).values()) < 600


@pytest.mark.parametrize(
    "query",
    [
        traffic.market_cpa_benchmarks,
        traffic.applications_by_ad_age,
        preparation.count_vectorize,
    ],
)
def test_result_is_recomputed_after_executor_data_loss(
    spark, messy_dir, as_if_large, query
):
    result = query(spark, messy_dir)
    expected = result.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    assert_same_rows(result, expected)


def test_extraction_pushes_down_filters_and_aggregates_before_join(spark, messy_dir):
    plan = get_executed_plan(job_features(*load_events_and_records(spark, messy_dir)))
    assert "EqualTo(medium,CPA)" in plan
    assert not re.search("visitsorganic|applicationstotal|loadedat|Python", plan)
    assert "Aggregate" not in plan.partition("Join")[0]


def test_top_ads_are_limited_before_shuffle(spark, messy_dir):
    plan = get_executed_plan(evaluation.underperforming_ads(spark, messy_dir))
    assert re.search("WindowGroupLimit .* Partial", plan)


def test_preview_avoids_global_sort(spark, messy_dir):
    assert "TakeOrderedAndProject" in get_executed_plan(
        evaluation.preview_predictions(spark, messy_dir)
    )


def test_grid_search_runs_as_single_aggregation(spark, messy_dir):
    feature_sets = {1: ("spend",), 2: ("spend", "age")}
    df = prepare_model_input(
        load_table(spark, messy_dir, "spend_history"), SPEND_LABEL, feature_sets[2]
    )
    sc = spark.sparkContext
    sc.setJobGroup("grid", "counts the jobs of a search")
    LinearGrid(feature_sets, SPEND_PENALTIES, 3).search(df, SPEND_LABEL.name)
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup("grid")) <= 2
