"""Frequency-ordered index encoding for categorical columns.

The dictionaries are stored in a table rather than in memory, so there is no limit on column
cardinality. Encoding is a lookup join.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobforecast.operators.lookups import Lookup, join_lookups, estimate_table_bytes
from jobforecast.operators.ordering import with_running_totals
from jobforecast.sources.folders import materialize, store
from jobforecast.sources.tables import create_local_dataframe

# Maps each categorical ad column to its index column in the encoded output.
INDEX_NAMES = {
    "state": "indexed_location",
    "city": "indexed_city",
    "onetcode": "indexed_onet",
}
CATEGORIES = tuple(INDEX_NAMES)


def declare_nominal(df: DataFrame, column: str, cardinality: int) -> DataFrame:
    """Set MLlib metadata marking a column as nominal with values ``0 .. cardinality - 1``."""
    attribute = {"type": "nominal", "name": column, "num_vals": cardinality}
    return df.withMetadata(column, {"ml_attr": attribute})


def nominal_size(df: DataFrame, column: str) -> int:
    """Return a column's cardinality from its MLlib metadata, or zero if it is continuous."""
    return df.schema[column].metadata.get("ml_attr", {}).get("num_vals", 0)


@dataclass(frozen=True)
class CategoryIndex:
    """Per-column dictionaries mapping categories to 0-based indices by descending frequency.

    Ties are broken by code point order. With n categories, null and unseen values share index n.
    ``entries`` has the columns ``column_name``, ``category_index``, ``category`` and
    ``row_count``, and includes one null-category row per indexed column.
    """

    entries: DataFrame
    category_counts: Mapping[str, int]
    byte_sizes: Mapping[str, int]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], path: str | None = None
    ) -> "CategoryIndex":
        """Fit all dictionaries in a single pass and write them to ``path`` if provided."""
        entries = _rank_categories(df, columns)
        return cls._measure(store(entries, path) if path else materialize(entries))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CategoryIndex":
        """Load previously saved dictionaries from ``path``."""
        return cls._measure(spark.read.parquet(path))

    @classmethod
    def _measure(cls, entries: DataFrame) -> "CategoryIndex":
        sizes = entries.groupBy("column_name").agg(
            F.count("category"), estimate_table_bytes(entries)
        )
        column_stats = sizes.collect()
        return cls(
            entries,
            {name: count for name, count, _ in column_stats},
            {name: size for name, _, size in column_stats},
        )

    def lookup(self, column: str, index_name: str) -> Lookup:
        """Return a lookup from a column's non-null categories to indices, keyed on ``column``."""
        is_known = (F.col("column_name") == column) & F.col("category").isNotNull()
        table = self.entries.filter(is_known).select(
            F.col("category").alias(column), F.col("category_index").alias(index_name)
        )
        return Lookup(table, [column], self.byte_sizes[column])

    def encode(
        self, df: DataFrame, output_cols: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Encode categorical columns as indices.

        ``output_cols`` maps input to output names. By default, all fitted columns are replaced.
        """
        output_cols = output_cols or {column: column for column in self.category_counts}
        temp_cols = {column: f"_{column}_index" for column in output_cols}
        encoded = join_lookups(
            df, *(self.lookup(column, temp_cols[column]) for column in output_cols)
        )
        for column, name in output_cols.items():
            unknown_index = self.category_counts[column]
            encoded = encoded.withColumn(
                name, F.coalesce(temp_cols[column], F.lit(unknown_index))
            )
            encoded = declare_nominal(encoded, name, unknown_index + 1)
        return encoded.select(*dict.fromkeys([*df.columns, *output_cols.values()]))


def _rank_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    unpivoted = df.unpivot([], list(columns), "column_name", "category").withColumn(
        "n", F.lit(1)
    )
    null_entries = create_local_dataframe(
        df.sparkSession,
        [(column, None, 0) for column in columns],
        "column_name string, category string, n int",
    )
    counts = (
        unpivoted.unionByName(null_entries)
        .groupBy("column_name", "category")
        .agg(F.sum("n").alias("row_count"), F.lit(1).alias("entries"))
    )
    order_by = [F.col("category").isNull(), F.desc("row_count"), "category"]
    return with_running_totals(counts, ["column_name"], order_by, ["entries"]).select(
        "column_name",
        F.col("entries_before").cast("int").alias("category_index"),
        "category",
        "row_count",
    )
