"""Tokenization of ad sources and conversion to sparse token count vectors."""

from dataclasses import dataclass

from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobforecast.functions.text import TOKEN_SEPARATORS, tokenize
from jobforecast.operators.categories import CategoryIndex
from jobforecast.operators.events import JOB_KEY
from jobforecast.operators.lookups import Lookup, join_lookups

# Largest vocabulary sent to tasks as a list. It must also be within the broadcast size limit.
MAX_LISTED_TOKENS = 50_000

# JSON template for a sparse vector's storage type, the only way to build one without a UDF.
_SPARSE_VECTOR_JSON = '{"vector": {"type": 0, "size": %d, "indices": %s, "values": %s}}'


def explode_source_tokens(ads_df: DataFrame) -> DataFrame:
    """Return one row per ad, split mode and token, with the token's 0-based position."""
    tokens_by_mode = (
        F.struct(
            F.lit(mode).alias("split_mode"),
            tokenize(F.col("source"), mode).alias("tokens"),
        )
        for mode in TOKEN_SEPARATORS
    )
    return ads_df.select(*JOB_KEY, F.inline(F.array(*tokens_by_mode))).select(
        *JOB_KEY, "split_mode", F.posexplode("tokens").alias("token_no", "token")
    )


@dataclass(frozen=True)
class Vocabulary:
    """All tokens seen in training, indexed by descending frequency and then by code point.

    MLlib's ``CountVectorizer`` would cap the vocabulary size and break ties nondeterministically.
    """

    index: CategoryIndex

    @classmethod
    def fit(
        cls, df: DataFrame, tokens_col: str, path: str | None = None
    ) -> "Vocabulary":
        """Fit a vocabulary on a column of token arrays, and save it to ``path`` if given."""
        tokens_df = df.select(F.explode(tokens_col).alias("token"))
        return cls(CategoryIndex.fit(tokens_df, ["token"], path))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Vocabulary":
        """Load a previously saved vocabulary."""
        return cls(CategoryIndex.load(spark, path))

    @property
    def size(self) -> int:
        """The number of tokens, which is also the vector length."""
        return self.index.category_counts["token"]

    def vectorize(self, df: DataFrame, tokens_col: str, output_col: str) -> DataFrame:
        """Add each row's token counts as a sparse vector, ignoring out-of-vocabulary tokens."""
        vocab_lookup = self.index.lookup("token", "token_index")
        if not (vocab_lookup.is_small and 0 < self.size <= MAX_LISTED_TOKENS):
            return self._vectorize_by_join(df, vocab_lookup, tokens_col, output_col)
        tokens = (
            vocab_lookup.table.toArrow().sort_by("token_index")["token"].to_pylist()
        )
        return CountVectorizerModel.from_vocabulary(
            tokens, tokens_col, output_col
        ).transform(df)

    def expand(self, df: DataFrame, vector_col: str) -> DataFrame:
        """Explode a vector into rows of ``token``, ``token_index`` and ``token_count``."""
        vector_struct = F.unwrap_udt(vector_col)
        entries = F.arrays_zip(
            vector_struct["indices"].alias("token_index"),
            vector_struct["values"].cast("array<long>").alias("token_count"),
        )
        vocab_lookup = self.index.lookup("token", "token_index")
        counts_df = df.select("*", F.inline(entries)).drop(vector_col)
        return join_lookups(
            counts_df, Lookup(vocab_lookup.table, ["token_index"], vocab_lookup.size)
        )

    def _vectorize_by_join(
        self, df: DataFrame, vocab_lookup: Lookup, tokens_col: str, output_col: str
    ) -> DataFrame:
        """Vectorize each distinct token list once, without holding the vocabulary in memory."""
        keyed_df = df.withColumn("_list", F.sha2(F.to_json(tokens_col), 256))
        lists_df = keyed_df.select("_list", tokens_col).distinct()
        matched_df = join_lookups(
            lists_df.select("_list", F.explode(tokens_col).alias("token")),
            vocab_lookup,
            how="inner",
        )
        entries = F.sort_array(F.collect_list(F.struct("token_index", "count")))
        counts_df = matched_df.groupBy("_list", "token_index").count()
        entries_df = counts_df.groupBy("_list").agg(
            F.to_json(entries["token_index"]).alias("_indices"),
            F.to_json(entries["count"]).alias("_values"),
        )
        joined_df = join_lookups(keyed_df, Lookup.of(entries_df, ["_list"])).fillna(
            "[]", ["_indices", "_values"]
        )
        vector_json = F.format_string(
            _SPARSE_VECTOR_JSON, F.lit(self.size), "_indices", "_values"
        )
        vector = F.from_json(vector_json, StructType().add("vector", VectorUDT()))[
            "vector"
        ]
        vector_with_metadata = vector.alias(
            output_col, metadata={"ml_attr": {"num_attrs": self.size}}
        )
        return joined_df.select(*df.columns, vector_with_metadata)
