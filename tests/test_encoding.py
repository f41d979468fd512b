import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F

from jobforecast.operators.categories import CategoryIndex, nominal_size
from jobforecast.operators.cleaning import cast_numeric, fill_missing
from jobforecast.operators.features import (
    FeatureEncoder,
    assemble_features,
    declare_label_classes,
)
from jobforecast.operators.splits import fold, with_split
from jobforecast.operators.tokens import Vocabulary
from jobforecast.sources.tables import create_local_dataframe
from tests.support import assert_same_rows, collect_multiset


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request):
    if request.param == "shuffle":
        request.getfixturevalue("as_if_large")


def create_cities_df(spark, names):
    return create_local_dataframe(spark, zip(names), "city string")


def test_fill_missing_replaces_null_nan_and_non_numeric_values(spark):
    df = cast_numeric(create_cities_df(spark, ["1.5", "abc", "NaN", None]), ["city"])
    assert_same_rows(fill_missing(df, ["city"]), zip([1.5, 99999.0, 99999.0, 99999.0]))


def test_categories_rank_by_frequency_then_code_point(spark, tmp_path, either_join):
    CategoryIndex.fit(
        create_cities_df(spark, [*"😀ｚbacc", None, None, None]),
        ["city"],
        f"{tmp_path}/index",
    )
    index = CategoryIndex.load(spark, f"{tmp_path}/index")
    expected = {"c": 0, "a": 1, "b": 2, "ｚ": 3, "😀": 4, "new": 5, None: 5}
    encoded_df = index.encode(
        create_cities_df(spark, expected), {"city": "indexed_city"}
    )
    assert_same_rows(encoded_df, expected.items())
    assert nominal_size(encoded_df, "indexed_city") == 6


@pytest.mark.parametrize("names", [[], ["a"]])
def test_category_index_has_null_entry_when_input_has_no_nulls(spark, names):
    entries_df = CategoryIndex.fit(create_cities_df(spark, names), ["city"]).entries
    assert_same_rows(
        entries_df.filter("category IS NULL"), [("city", len(names), None, 0)]
    )


def test_loaded_vocabulary_vectorizes_unseen_rows(spark, tmp_path, either_join):
    def create_tokens_df(*token_lists):
        return create_local_dataframe(
            spark, enumerate(token_lists), "id int, tokens array<string>"
        )

    Vocabulary.fit(
        create_tokens_df(["b", "c", "c"], ["a", ""]), "tokens", f"{tmp_path}/words"
    )
    vocabulary = Vocabulary.load(spark, f"{tmp_path}/words")
    unseen_df = create_tokens_df(
        ["b", "new", "c", "b"], ["new"], [], ["", "a"], ["", "a"]
    )
    vectors = (
        vocabulary.vectorize(unseen_df, "tokens", "counts").orderBy("id").collect()
    )
    expected = [{0: 1, 3: 2}, {}, {}, {1: 1, 2: 1}, {1: 1, 2: 1}]
    assert [row.counts for row in vectors] == [
        SparseVector(4, counts) for counts in expected
    ]


def test_loaded_encoder_adds_vector_per_feature_set_without_refitting(spark, tmp_path):
    def create_ads_df(*rows):
        return create_local_dataframe(spark, rows, "cpa double, state string")

    feature_sets = {1: ("cpa",), 2: ("state", "cpa")}
    encoder = FeatureEncoder.fit(
        create_ads_df((1, "TX"), (2, "TX"), (3, "NY")), feature_sets
    )
    encoder.save(spark, f"{tmp_path}/encoder")
    encoded_df = FeatureEncoder.load(spark, f"{tmp_path}/encoder").transform(
        create_ads_df((7, "NY"), (8, "CA"))
    )
    actual = [
        (list(row.features_1), list(row.features_2)) for row in encoded_df.collect()
    ]
    assert sorted(actual) == [([7], [1, 7]), ([8], [2, 8])]


def test_label_metadata_allows_more_than_100_classes(spark):
    df = create_local_dataframe(spark, [(1, 0), (2, 2), (3, 149)], "x double, y double")
    train_df = assemble_features(declare_label_classes(df, "y"), ["x"], "features")
    assert DecisionTreeClassifier(labelCol="y").fit(train_df).numClasses == 150


def test_table_without_job_keys_splits_by_content(spark):
    df = spark.range(6000).select((F.col("id") % 3000).alias("visits"))
    split_counts = collect_multiset(with_split(df).select("visits", "side", fold(3)))
    assert set(split_counts.values()) == {2}
    assert sum(split == "train" for _, split, _ in split_counts) == pytest.approx(
        2100, abs=100
    )
    assert split_counts == collect_multiset(
        with_split(df.repartition(5)).select("visits", "side", fold(3))
    )
