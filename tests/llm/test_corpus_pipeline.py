"""End-to-end pipeline tests on a corpus with documents injected to trigger each stage."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from jobforecast.sources.folders import store
from tests.llm.corpora import (
    documents,
    replace_random_words,
    reference_token_ids,
    generate_text,
    with_edge_case_rows,
)
from tests.support import collect_tuples


def test_each_stage_applies_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(22)
    clean = [generate_text(rng, 200) for _ in range(40)]
    unique_text = generate_text(rng, 150)
    # The low-quality text is synthetic.
    injected = [
        generate_text(rng, 80).replace(" ", "### "),
        clean[1],
        replace_random_words(rng, clean[2], 2),
    ]
    injected += [f"{unique_text}\n{clean[3]}", f"{clean[4]}\n{clean[5]}"]
    rows = with_edge_case_rows(clean + injected)
    docs_df = documents(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )

    texts_by_stage, input_dtypes = {}, docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = store(stage(spark, docs_df, ""), f"{tmp_path}/{name}")
        texts_by_stage[name] = dict(collect_tuples(docs_df.select("doc_id", "text")))
        assert docs_df.dtypes == input_dtypes and docs_df.count() == len(
            texts_by_stage[name]
        )
    unchanged = {
        doc_id: text for doc_id, text in rows if doc_id in {*range(40), 2**33, 2**62}
    }
    assert texts_by_stage["quality_rules"] == unchanged | dict(rows[41:45])
    assert texts_by_stage["near_dedup"] == unchanged | dict(rows[43:45])
    assert texts_by_stage["sentence_dedup"] == unchanged | {43: f"{unique_text}\n"}
    assert docs_df.filter("n_chars != length(text) or kept != 'kept'").isEmpty()

    token_counts_df = (
        corpus_pipeline.pack_sequences(spark, docs_df, "")
        .groupBy("doc_id")
        .sum("length")
    )
    expected = {
        doc_id: len(reference_token_ids(text)) + 1
        for doc_id, text in texts_by_stage["sentence_dedup"].items()
    }
    assert dict(collect_tuples(token_counts_df)) == expected


def test_downstream_stages_handle_edge_cases_in_isolation(spark):
    docs_df = documents(
        spark, [(1, None), (2, ""), (3, "a b"), (3, "a b"), (4, "A  b"), (None, "c")]
    )
    for stage, expected in [
        (corpus_pipeline.drop_near_duplicates, [1, 2, 3]),
        (corpus_pipeline.cut_repeated_spans, [3, 4]),
        (corpus_pipeline.pack_sequences, [1, 2, 3, 4]),
    ]:
        assert (
            sorted(row.doc_id for row in stage(spark, docs_df, "").collect())
            == expected
        )


def test_pipeline_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
