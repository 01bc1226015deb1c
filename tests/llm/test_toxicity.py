"""Test clause scoring against hand-computed values, transducer composition, and training on labelled data.

All abusive sentences here are synthetic test data.
"""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from careatlas.llm import abuse_grammar, queries
from careatlas.llm.abuse_lexicon import Symbol
from careatlas.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
)
from careatlas.sources.tables import create_literal_table, read_input
from tests.llm.support import add_clashing_columns, make_documents_df, random_words
from tests.support import bag, collect_tuples


@pytest.mark.parametrize(
    ("text", "evidence", "toxic"),
    [
        ("You are an IDIOT.", 3, True),
        ("Stupid people like you", 3, True),
        ("What a stupid bug.", 1, False),
        ("Thank you. Stupid bug, that.", 1, False),
        ("You are not an idiot.", 0.3, False),
        ("You aren’t stupid", 0.3, False),
        ("That is not true, you idiot", 3, True),
        ("She said you are an idiot.", 0.45, False),
        ('"You idiot!" she shouted.', 0.45, False),
        ("I said you are an idiot.", 3, True),
        ("I will kill you.", 4, True),
        ("Go hang yourself", 4, True),
        ("I would never hurt you.", 0.4, False),
        ("Then you kill the process.", 0.4, False),
        ("Kill the process.", 0.2, False),
        ("Je vais te tuer", 4, True),
        ("Du bist kein Trottel", 0.3, False),
        ("You worthless, pathetic loser", 9, True),
        ("Skills change with the dumbbell.", 0, False),
    ],
)
def test_scores_words_in_clause_context(text, evidence, toxic):
    (result,) = ToxicityModel().assess(pa.array([text])).to_pylist()
    assert (result["evidence"], result["score"] >= 0.7) == (
        pytest.approx(evidence),
        toxic,
    )


def accepted_paths(fst, symbols):
    paths = [((), start, 1.0) for start in range(fst.n_starts)]
    for symbol in symbols:
        paths = [
            ((*out, arc.output), arc.target, w * arc.weight)
            for out, state, w in paths
            for arc in fst.arcs[state][symbol]
        ]
    return [(output, weight * fst.finals[state]) for output, state, weight in paths]


@given(
    st.lists(
        st.sampled_from(
            [symbol for symbol in Symbol if not symbol.name.startswith("THE_")]
        ),
        max_size=14,
    )
)
def test_composed_grammar_weight_matches_transducer_cascade(symbols):
    paths = accepted_paths(
        abuse_grammar.build_insult_transducer(), symbols
    ) + accepted_paths(abuse_grammar.build_threat_transducer(), symbols)
    for fst in (
        abuse_grammar.target(),
        abuse_grammar.build_negation_transducer(),
        abuse_grammar.build_reported_speech_transducer(),
    ):
        paths = [
            (output, path_weight * w)
            for previous_output, path_weight in paths
            for output, w in accepted_paths(fst, previous_output)
        ]
    assert abuse_grammar.abuse_grammar().weight(symbols) == pytest.approx(
        sum(weight for _, weight in paths)
    )


def test_learns_new_insults_but_not_neutral_words_from_near_duplicates(spark):
    rng = random.Random(0)
    vocabulary = random_words(rng, 300)
    duplicated_words = random_words(rng, 40)

    def make_text(words, n_insults):
        insults = [
            rng.choice(["zyx", f"qwert{rng.choice('aeiou')}"]) for _ in range(n_insults)
        ]
        return " ".join(rng.sample(words + insults, len(words) + n_insults))

    texts = [
        make_text(rng.choices(vocabulary, k=40), 5 * (doc_id % 5 == 0))
        for doc_id in range(400)
    ]
    texts += [make_text(duplicated_words, 9) for _ in range(30)]
    labels = [
        (doc_id, int(doc_id % 5 == 0 or doc_id >= 400)) for doc_id in range(430)
    ] + [(None, 1), (1, None), (2, 7), (999, 1)]
    labels = add_clashing_columns(
        create_literal_table(spark, labels, "doc_id long, toxic int")
    )
    model = fit_toxicity_model(make_documents_df(spark, enumerate(texts)), labels)
    assert (model.lexicon.insults, model.lexicon.insult_stems) == ({"zyx"}, {"qwert"})

    test_texts = [
        "zyx and qwertissimo and qwerta",
        "not a qwertissimo",
        " ".join(duplicated_words),
    ]
    scored_df = score_toxicity(make_documents_df(spark, enumerate(test_texts)), model)
    assert bag(scored_df, "doc_id", "rejected") == [(0, True), (1, False), (2, False)]


def test_predicts_held_out_labels(spark, sample_dir):
    rows = (
        queries.toxic_documents(spark, sample_dir)
        .join(read_input(spark, sample_dir, "labels"), "doc_id")
        .toPandas()
    )
    assert (rows.predicted == (rows.score >= 0.7)).all() and rows.score.between(
        0, 1
    ).all()
    held_out = rows[rows.held_out]
    assert held_out.predicted[held_out.toxic == 1].mean() >= 0.75
    assert held_out.predicted[held_out.toxic == 0].mean() <= 0.01


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, 1), (2, 0)]])
def test_scores_edge_case_rows_with_uninformative_labels(spark, labels):
    toxic_suffix = "".join(f"You pathetic idiot number {n}. " for n in range(9))
    clean_rows = [(1, None), (2, ""), (3, "Fine."), (3, "Fine."), (None, "Fine too.")]
    documents_df = make_documents_df(
        spark, [*clean_rows, (4, "All is well. " * 200_000 + toxic_suffix)]
    )
    model = fit_toxicity_model(
        documents_df, create_literal_table(spark, labels, "doc_id long, toxic int")
    )
    scored_df = score_toxicity(documents_df, model)
    assert collect_tuples(
        scored_df.where("score >= 0.1"), "doc_id", "worst_clause"
    ) == [(4, "You pathetic idiot number 8")]

    filtered_df = drop_toxic(documents_df, model)
    assert filtered_df.columns == documents_df.columns
    assert bag(filtered_df, "doc_id", "text") == bag(clean_rows)
    assert score_toxicity(documents_df.limit(0), model).isEmpty()
