"""Profiling reports on training data quality and on how the columns relate to the label."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobforecast.functions.numbers import sum_or_zero, to_number, has_multiple_values
from jobforecast.functions.occupations import (
    is_well_formed,
    onet_broad,
    onet_detailed,
    onet_major,
)
from jobforecast.operators.categories import nominal_size
from jobforecast.operators.cleaning import MISSING_SENTINEL, Label
from jobforecast.operators.features import declare_label_classes
from jobforecast.operators.lookups import Lookup, join_lookups, estimate_table_bytes
from jobforecast.operators.ordering import with_running_totals
from jobforecast.sources.folders import materialize
from jobforecast.sources.tables import create_local_dataframe


def audit_columns(history_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile each string column: numeric parse counts, and the mean before and after imputation."""
    parsed_df = history_df.select(
        *columns, *(to_number(F.col(c)).alias(f"_{c}") for c in columns)
    )

    def build_column_stats(name: str) -> Column:
        number = F.col(f"_{name}")
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(number).alias("number_count"),
            (F.count("*") - F.count(name)).alias("null_count"),
            (F.count(name) - F.count(number)).alias("malformed_count"),
            F.min(number).alias("min_value"),
            F.max(number).alias("max_value"),
            F.avg(number).alias("mean_value"),
            F.avg(F.coalesce(number, F.lit(MISSING_SENTINEL))).alias("mean_filled"),
        )

    return parsed_df.agg(
        F.array(*map(build_column_stats, columns)).alias("audits")
    ).select(F.inline("audits"))


def occupation_code_levels(records_df: DataFrame) -> DataFrame:
    """Return each distinct occupation code with its three hierarchy levels and a format check."""
    code = F.col("onetcode")
    counts_df = (
        records_df.filter(code.isNotNull())
        .groupBy(code)
        .agg(F.count("*").alias("record_count"))
    )
    return counts_df.select(
        "*",
        onet_detailed(code).alias("detailed"),
        onet_broad(code).alias("broad"),
        onet_major(code).alias("major"),
        is_well_formed(code).alias("well_formed"),
    )


def count_label_classes(history_df: DataFrame, label: Label) -> DataFrame:
    """Count rows per valid ``label`` value and annotate the label with its number of classes."""
    counts_df = materialize(
        history_df.groupBy(label.value().try_cast("long").alias("label")).agg(
            F.count("*").alias("row_count")
        )
    )
    invalid_count = (
        counts_df.filter(F.col("label").isNull()).agg(sum_or_zero("row_count")).scalar()
    )
    classes_df = declare_label_classes(
        counts_df.filter(F.col("label").isNotNull()), "label"
    )
    num_classes = F.lit(nominal_size(classes_df, "label")).cast("long")
    return classes_df.withColumns(
        {"num_classes": num_classes, "invalid_rows": invalid_count}
    )


def compute_category_effects(
    ads_df: DataFrame, label: str, columns: Sequence[str]
) -> DataFrame:
    """Compute the fraction of label variance explained by each categorical column (eta squared).

    ``adjusted`` corrects for the variance explained by chance, given the number of categories.
    """
    row_count, mean = F.col("rows"), F.col("mean")
    category_stats_df = (
        ads_df.unpivot([label], list(columns), "column_name", "category")
        .groupBy("column_name", "category")
        .agg(
            F.count("*").alias("rows"),
            F.avg(label).alias("mean"),
            F.var_pop(label).alias("variance"),
            F.min(label).alias("lowest"),
            F.max(label).alias("highest"),
        )
    )
    n, k = F.sum(row_count), F.count("*")
    ss_between = F.greatest(
        F.sum(row_count * mean * mean) - F.sum(row_count * mean) ** 2 / n, F.lit(0.0)
    )
    ss_total = ss_between + F.sum(row_count * F.col("variance"))
    explained = F.when(
        F.min("lowest") < F.max("highest"), F.try_divide(ss_between, ss_total)
    )
    return category_stats_df.groupBy("column_name").agg(
        k.alias("category_count"),
        explained.alias("explained"),
        (1 - (1 - explained) * F.try_divide(n - 1, n - k)).alias("adjusted"),
    )


def compute_correlations(ads_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson and Spearman correlations of numeric columns, dropping nulls pairwise."""
    values_df = ads_df.select(*sorted(columns))
    ranked_df = join_lookups(values_df, *_build_rank_lookups(values_df))
    pairs = list(combinations(values_df.columns, 2))

    def build_observation(pair_id: int, a: str, b: str) -> Column:
        fields = F.struct(F.lit(pair_id), a, b, f"{a}_beside_{b}", f"{b}_beside_{a}")
        return fields.cast(
            "struct<pair int, a double, b double, rank_a double, rank_b double>"
        )

    observations = F.inline(
        F.array(*(build_observation(i, *pair) for i, pair in enumerate(pairs)))
    )
    correlations_df = (
        ranked_df.select(observations)
        .filter(F.col("a").isNotNull() & F.col("b").isNotNull())
        .groupBy("pair")
        .agg(
            F.count("*").alias("row_count"),
            _correlation("a", "b").alias("pearson"),
            _correlation("rank_a", "rank_b").alias("spearman"),
        )
    )
    pairs_df = create_local_dataframe(
        ads_df.sparkSession,
        [(i, *pair) for i, pair in enumerate(pairs)],
        "pair int, column_a string, column_b string",
    )
    return (
        pairs_df.join(correlations_df, "pair", "left")
        .fillna(0, "row_count")
        .drop("pair")
    )


def _correlation(a: str, b: str) -> Column:
    """Return Pearson's r, or null for a constant column, where ``corr`` would divide by zero."""
    pearson = F.try_divide(F.covar_pop(a, b), F.sqrt(F.var_pop(a) * F.var_pop(b)))
    return F.when(has_multiple_values(a) & has_multiple_values(b), pearson)


def _build_rank_lookups(values_df: DataFrame) -> list[Lookup]:
    """Build a lookup per column ``a`` from distinct values to mean ranks ``<a>_beside_<b>``.

    A value's rank varies by column pair, because each pair counts only the rows where the
    other column ``b`` is non-null. A single sort of the distinct values covers all pairs.
    """
    columns = values_df.columns
    not_null_flags = {f"has_{name}": F.col(name).isNotNull() for name in columns}
    counts_df = (
        values_df.withColumns(not_null_flags)
        .unpivot(list(not_null_flags), columns, "column_name", "value")
        .filter(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(*(F.count_if(f"has_{name}").alias(name) for name in columns))
    )
    mean_ranks = ((F.col(f"{b}_before") + (F.col(b) + 1) / 2).alias(b) for b in columns)
    cumulative_df = with_running_totals(counts_df, ["column_name"], ["value"], columns)
    ranks_df = materialize(cumulative_df.select("column_name", "value", *mean_ranks))
    sizes = dict(
        ranks_df.groupBy("column_name").agg(estimate_table_bytes(ranks_df)).collect()
    )

    def build_lookup(a: str) -> Lookup:
        rank_cols = (F.col(b).alias(f"{a}_beside_{b}") for b in columns if b != a)
        lookup_df = ranks_df.filter(F.col("column_name") == a).select(
            F.col("value").alias(a), *rank_cols
        )
        return Lookup(lookup_df, [a], sizes.get(a, 0))

    return [build_lookup(a) for a in columns]
