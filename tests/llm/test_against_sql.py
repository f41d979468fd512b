"""Check that queries with a SQL equivalent return the same results as DuckDB."""

import duckdb
import numpy as np
import pytest

from jobforecast.llm import queries, queries_sql
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, load_sample_rows
from tests.llm.test_embedding_dedup import generate_clustered_vectors, embeddings
from tests.support import DUCKDB_TYPES, assert_same_rows


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    directory = tmp_path_factory.mktemp("corpus")
    doc_rows = load_sample_rows("sf0.001") + list(
        enumerate(EDGE_CASE_TEXTS, start=10**6)
    )
    documents(spark, doc_rows).write.parquet(f"{directory}/documents.parquet")
    vectors = [
        *generate_clustered_vectors(64, 300, np.random.default_rng(23)),
        None,
        [0.0] * 64,
    ]
    embedding_rows = [
        (vec_id, vector, vec_id % 3 or None) for vec_id, vector in enumerate(vectors)
    ]
    embeddings(spark, embedding_rows).write.parquet(f"{directory}/embeddings.parquet")
    return str(directory)


@pytest.mark.parametrize("name", ["near_dedup", "embedding_dedup", "suffix_dedup"])
def test_query_matches_duckdb(spark, corpus_dir, name):
    actual_df = getattr(queries, name)(spark, corpus_dir)
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings"):
            conn.read_parquet(f"{corpus_dir}/{table}.parquet/*.parquet").create_view(
                table
            )
        expected = conn.sql(getattr(queries_sql, name.upper()))
        assert actual_df.columns == expected.columns
        assert [DUCKDB_TYPES[dtype] for _, dtype in actual_df.dtypes] == list(
            map(str, expected.types)
        )
        assert_same_rows(actual_df, expected.fetchall())
