"""Check character models against reference Kneser-Ney, and language identification on held-out and edge-case texts."""

from __future__ import annotations

import math
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from careatlas.llm import kneser_ney, queries
from careatlas.llm.fitting import bounded_stratified_sample
from careatlas.llm.language import (
    drop_unidentified,
    fit_language_identifier,
    identify_languages,
)
from careatlas.sources.tables import create_literal_table, read_input
from tests.llm.support import add_clashing_columns, make_documents_df
from tests.support import bag, get_query_plan, collect_tuples


def extract_ngrams(text, order):
    padded = " " * (order - 1) + "".join(
        f"{word} " for word in re.findall(r"[^\W\d_]+", text.lower())
    )
    return [padded[start : start + order] for start in range(len(padded) - order + 1)]


def reference_surprisal_bits(training_texts, text, order):
    counts = {
        order: Counter(
            ngram
            for document in training_texts
            for ngram in extract_ngrams(document, order)
        )
    }
    for length in range(order - 1, 0, -1):
        counts[length] = Counter(ngram[1:] for ngram in counts[length + 1])

    def probability(ngram):
        if not ngram:
            return 2**-16
        ngram_counts = counts[len(ngram)]
        n1, n2 = (
            list(ngram_counts.values()).count(frequency) + 1 for frequency in (1, 2)
        )
        discount = n1 / (n1 + 2 * n2)
        successor_counts = [
            count for other, count in ngram_counts.items() if other[:-1] == ngram[:-1]
        ]
        if not successor_counts:
            return probability(ngram[1:])
        return (
            max(ngram_counts[ngram] - discount, 0)
            + discount * len(successor_counts) * probability(ngram[1:])
        ) / sum(successor_counts)

    return -sum(math.log2(probability(ngram)) for ngram in extract_ngrams(text, order))


@pytest.mark.parametrize("order", [1, 4])
def test_surprisal_matches_interpolated_kneser_ney(spark, monkeypatch, order):
    training = {
        "a": ["The cat sat on the mat.", "That hat, the 2 cats!"],
        "b": ["Été à Sète", "tête-à-tête", "?"],
    }
    rows = [(language, text) for language, texts in training.items() for text in texts]
    models = kneser_ney.fit_character_models(
        create_literal_table(spark, rows, "lang string, text string"), order
    )
    texts = ["", "the CAT", "...", "tête 42 ζω", "a", "that mat " * 40, ""]
    monkeypatch.setattr(kneser_ney, "_POSITIONS_AT_ONCE", 7)
    costs = kneser_ney.compute_passage_costs(
        pa.array(texts), list(models.values()), order
    )
    assert costs.per_text(costs.lengths).tolist() == [
        len(extract_ngrams(text, order)) for text in texts
    ]
    for actual, text in zip(costs.per_text(costs.bits), texts):
        assert actual == pytest.approx(
            [
                reference_surprisal_bits(corpus, text, order)
                for corpus in training.values()
            ],
            rel=1e-5,
        )


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    result_df = queries.document_languages(spark, sample_dir).join(
        read_input(spark, sample_dir, "documents"), "doc_id"
    )
    rows = result_df.toPandas()
    assert 0.2 < rows.held_out.mean() < 0.3
    assert (rows.lang == rows.lang_pred)[rows.held_out].mean() >= 0.99
    assert rows.score.between(0, 1).all() and rows.rejected.mean() <= 0.002


@pytest.fixture(scope="module")
def identifier(spark, sample_dir):
    return fit_language_identifier(
        add_clashing_columns(read_input(spark, sample_dir, "documents")),
        sample_bytes=150_000,
    )


def test_unknown_languages_and_texts_without_letters_are_rejected(
    spark, sample_dir, identifier
):
    french = (
        read_input(spark, sample_dir, "documents")
        .where("lang = 'fr' AND n_chars > 2000")
        .first()
        .text
    )
    unknown = [
        "Съешь же ещё этих мягких булок, да выпей чаю.",
        "Hyvää päivää, kuinka voit tänään? Kyllä kiitos.",
    ]
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 34 \N{COMBINING ACUTE ACCENT}"),
        *enumerate(unknown, 4),
    ]
    documents_df = make_documents_df(
        spark, [*rows, (6, french), (6, french), (None, french.upper() * 1200)]
    )
    result_df = identify_languages(documents_df, identifier)
    assert (
        bag(result_df.where("doc_id < 4"), "lang_pred", "score", "cross_entropy")
        == [("und", 0.0, None)] * 3
    )
    assert bag(result_df.where("NOT rejected"), "doc_id", "lang_pred") == bag(
        [(6, "fr"), (6, "fr"), (None, "fr")]
    )

    filtered_df = drop_unidentified(documents_df, identifier)
    assert filtered_df.columns == documents_df.columns
    assert bag(filtered_df, "doc_id") == bag([(6,), (6,), (None,)])
    assert get_query_plan(filtered_df).count("ArrowEvalPython") == 1


def test_bilingual_text_gets_dominant_language_and_is_not_rejected(
    spark, sample_dir, identifier
):
    documents_df = read_input(spark, sample_dir, "documents").where(
        "n_chars BETWEEN 2000 AND 3000"
    )
    german, spanish = (
        documents_df.where(col("lang") == lang).first().text for lang in ("de", "es")
    )
    result_df = identify_languages(
        make_documents_df(spark, [(1, german[:2000] * 200 + spanish[:2000] * 300)]),
        identifier,
    )
    assert collect_tuples(result_df, "lang_pred", "score", "rejected") == [
        ("es", pytest.approx(0.6, abs=0.05), False)
    ]


def test_ties_break_alphabetically_and_invalid_training_rows_are_ignored(spark):
    rows = [
        ("b", "same words"),
        ("a", "same words"),
        ("a", "same words"),
        (None, "x"),
        ("c", None),
        ("d", "123"),
    ]
    identifier = fit_language_identifier(
        create_literal_table(spark, rows, "lang string, text string")
    )
    assert list(identifier.models) == ["a", "b"]
    (row,) = identify_languages(
        make_documents_df(spark, [(1, "same")]), identifier
    ).collect()
    assert (row.lang_pred, row.score) == ("a", pytest.approx(0.5, abs=0.01))


def test_language_is_undetermined_without_training_data(spark):
    identifier = fit_language_identifier(
        create_literal_table(spark, [], "lang string, text string")
    )
    result_df = identify_languages(make_documents_df(spark, [(1, "word")]), identifier)
    assert collect_tuples(result_df) == [(1, "und", 0.0, None, 0.0, True)]
    assert identify_languages(make_documents_df(spark, []), identifier).isEmpty()


def test_stratified_sample_respects_budget_regardless_of_partitioning(spark):
    df = spark.range(5000).selectExpr(
        "id", "CASE WHEN id < 3 THEN 'rare' WHEN id > 9 THEN 'usual' END AS kind"
    )
    first, second = (
        bag(bounded_stratified_sample(df.repartition(n), "kind", "id", 95, lit(10)))
        for n in (1, 3)
    )
    assert first == second
    assert Counter(row[0] for row in first) == {"rare": 3, "usual": 10}
