"""End-to-end tests of the pipeline stages on sample data with injected synthetic and edge-case rows."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, expr, length

import corpus_pipeline
from careatlas.session import materialized
from careatlas.sources.storage import load_table
from careatlas.sources.tables import create_literal_table, read_input
from tests.llm.support import add_clashing_columns
from tests.support import collect_tuples

FIRST_SYNTHETIC_ID = 10**6


def test_each_stage_drops_expected_synthetic_rows_and_keeps_clean_documents(
    spark, sample_dir
):
    documents, labels = (
        read_input(spark, sample_dir, name) for name in ("documents", "labels")
    )
    clean_docs = documents.join(
        labels.filter("toxic = 0 AND quality = 1"), "doc_id", "left_semi"
    )
    text = (
        clean_docs.filter("lang = 'en' AND n_chars > 2000")
        .orderBy("doc_id")
        .first()
        .text
    )
    reversed_text = " ".join(reversed(text.split()))
    # Synthetic test cases: each text is paired with the stage expected to drop it.
    cases = [
        ("You worthless idiot. I will kill you, stupid loser.", "toxicity"),
        ("Съешь же ещё этих мягких французских булок, да выпей же чаю.", "language"),
        (None, "language"),
        ("", "language"),
        (text, "near_duplicates"),
        (f"{text} and the end", "near_duplicates"),
        (reversed_text * 30, None),
    ]
    rows = [
        (doc_id, case_text, None, None, None)
        for doc_id, (case_text, _) in enumerate(cases, FIRST_SYNTHETIC_ID)
    ]
    docs = add_clashing_columns(
        documents.union(
            create_literal_table(spark, [*rows, rows[-1]], documents.schema)
        )
    )

    def collect_doc_ids(df):
        return {doc_id for (doc_id,) in collect_tuples(df, "doc_id")}

    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        filtered_docs = materialized(stage(spark, docs, sample_dir))
        dropped_ids = collect_doc_ids(docs) - collect_doc_ids(filtered_docs)
        assert filtered_docs.columns == docs.columns
        assert {doc_id for doc_id in dropped_ids if doc_id >= FIRST_SYNTHETIC_ID} == {
            doc_id
            for doc_id, (_, expected_stage) in enumerate(cases, FIRST_SYNTHETIC_ID)
            if expected_stage == name
        }
        assert name == "near_duplicates" or not dropped_ids & collect_doc_ids(
            clean_docs
        )
        docs = filtered_docs

    assert (
        docs.count()
        == docs.select("text").distinct().count()
        == len(collect_doc_ids(docs))
    )
    packed = materialized(packing_stage(spark, docs, sample_dir))
    assert collect_doc_ids(packed) == collect_doc_ids(docs)
    assert packed.filter(
        (length("ids") != 4 * col("length")) | expr("offset + length > 1024")
    ).isEmpty()


@pytest.mark.parametrize("texts", [[], ["Some plain words", "some plain words", None]])
def test_pipeline_runs_end_to_end_on_tiny_tables(spark, tmp_path, texts):
    rows = [(doc_id, text, "en") for doc_id, text in enumerate(texts)]
    create_literal_table(
        spark, rows, "doc_id long, text string, lang string"
    ).write.parquet(f"{tmp_path}/documents.parquet")
    create_literal_table(spark, [], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert (
        collect_tuples(corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "length")
        == [(0, 4)][: len(texts)]
    )

    corpus_pipeline.main([str(tmp_path), f"{tmp_path}/sequences"])
    assert (
        collect_tuples(load_table(spark, f"{tmp_path}/sequences"), "documents")
        == [([(0, 4, 0)],)][: len(texts)]
    )
