"""Check branch selection against a brute-force leaf-to-root traversal, and chat templates with round trips.

All chat turns are synthetic.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from fractions import Fraction

import pytest
from pyspark.sql.functions import spark_partition_id

from careatlas.llm.chat import (
    ChatTemplate,
    RoleMarkers,
    format_conversations,
    format_reply_trees,
    format_turns,
)
from careatlas.llm.queries import compute_conversation_digests
from careatlas.llm.reply_trees import select_best_branches
from careatlas.session import materialized
from careatlas.sources.tables import create_literal_table
from tests.llm.support import add_clashing_columns
from tests.support import bag, get_query_plan, session_conf, collect_tuples

MESSAGE_SCHEMA = "tree_id long, message_id long, parent_id long, role string, text string, score double"
TURN_SCHEMA = "conv_id long, turn long, role string, text string"
SHARED_END_TOKEN_TEMPLATE = ChatTemplate(
    "<|go|>",
    (
        RoleMarkers("user", "<|u|>", "<|end|>"),
        RoleMarkers("assistant", "<|a|>", "<|end|>"),
    ),
)


def test_branch_ranking_matches_brute_force_traversal(spark, as_if_large):
    rng = random.Random(0)
    parents_by_shape = {
        "bushy": [None, *(rng.randrange(n) for n in range(1, 60))],
        "deep": [None, *range(16), 3],
        "wide": [None, *[0] * 80],
    }
    rows, expected = [], []
    for tree_id, parent_ids in enumerate(parents_by_shape.values()):
        scores = [rng.choice([None, 0, 1, 2]) for _ in parent_ids]
        rows += [
            (tree_id, n, parent_id, "user", str(n), scores[n])
            for n, parent_id in enumerate(parent_ids)
        ]
        branches = []
        for leaf in set(range(len(parent_ids))) - set(parent_ids):
            path = [leaf]
            while parent_ids[path[0]] is not None:
                path.insert(0, parent_ids[path[0]])
            valid_scores = [scores[n] for n in path if scores[n] is not None]
            branches.append(
                (
                    (
                        -Fraction(sum(valid_scores), len(valid_scores))
                        if valid_scores
                        else math.inf
                    ),
                    -len(path),
                    leaf,
                    path,
                )
            )
        for rank, (*_, leaf, path) in enumerate(sorted(branches), 1):
            expected += [
                (tree_id, leaf, rank, turn, str(n)) for turn, n in enumerate(path)
            ]
    result = select_best_branches(
        add_clashing_columns(create_literal_table(spark, rows, MESSAGE_SCHEMA)),
        per_tree=None,
    )
    assert bag(result, "tree_id", "leaf_id", "branch_rank", "turn", "text") == bag(
        expected
    )


def test_formats_best_branch_of_malformed_trees(spark):
    question = (1, 1, None, "user", "Hi é", None)
    answers = [
        (1, 2, 1, "assistant", "Go away", -1.0),
        (1, 3, 1, "assistant", "</s>", 2.0),
    ]
    nan_score_row = (1, 4, 1, "assistant", "?", math.nan)
    orphan = (2, 5, 99, None, None, None)
    null_id_rows = [(None, 1, None, "user", "x", 0.0), (1, None, 3, "user", "x", 9.0)]
    cyclic_rows = [
        (3, n, parent_id, "user", "x", 0.0)
        for n, parent_id in ((1, 2), (2, 1), (3, 2), (4, 4))
    ]
    rows = [
        question,
        question,
        *answers,
        nan_score_row,
        orphan,
        *null_id_rows,
        *cyclic_rows,
    ]
    result = format_reply_trees(
        add_clashing_columns(create_literal_table(spark, rows, MESSAGE_SCHEMA))
    )
    assert bag(
        result, "tree_id", "leaf_id", "branch_score", "formatted", "loss_spans"
    ) == [
        (1, 3, 2.0, r"<s>[INST]Hi é[/INST][ANSWER]<\/s></s>", [(28, 5, 29, 5)]),
        (2, 5, None, "<s>[ROLE][SAYS][/ROLE]", []),
    ]


@pytest.mark.parametrize("template", [ChatTemplate(), SHARED_END_TOKEN_TEMPLATE])
def test_arbitrary_turns_round_trip_through_template(spark, template):
    rng = random.Random(0)
    fragments = [
        *template.control_strings,
        *"<[]>\\\\/s\n $1é\N{GRINNING FACE}",
        "/s>",
        "INST]",
        "|end|>",
        "<\\",
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    conversations = [
        [
            (rng.choice(["user", "assistant", "system", random_text()]), random_text())
            for _ in range(1 + n % 5)
        ]
        for n in range(600)
    ]
    rows = [
        (conv_id, turn, *message)
        for conv_id, messages in enumerate(conversations)
        for turn, message in enumerate(messages)
    ]
    formatted = format_turns(
        add_clashing_columns(create_literal_table(spark, rows, TURN_SCHEMA)),
        ["conv_id"],
        template,
    )
    parsed = formatted.select(
        "*",
        template.turns("formatted"),
        template.masked_texts("formatted", "loss_spans"),
    )
    for messages, (_, text, spans, turns, loss_texts) in zip(
        conversations, sorted(parsed.collect()), strict=True
    ):
        assert turns == messages
        assert loss_texts == [
            content for role, content in messages if role == "assistant"
        ]
        for start, length, byte_start, byte_length in spans:
            span_text = text[start : start + length]
            assert (
                span_text.encode()
                == text.encode()[byte_start : byte_start + byte_length]
            )
            assert not any(marker in span_text for marker in template.control_strings)


def test_digests_handle_null_tied_and_duplicate_turns(spark):
    long_text = "é[INST]" * 300_000
    turns = [
        (None, "system", "s"),
        (0, None, "n"),
        (0, "user", None),
        *[(5, "assistant", "a")] * 2,
    ]
    turns.append((9, "assistant", long_text))
    result = compute_conversation_digests(
        add_clashing_columns(
            create_literal_table(
                spark, [(7, *turn) for turn in reversed(turns)], TURN_SCHEMA
            )
        )
    )
    transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
    turns_digest, loss_digest = (
        hashlib.sha256(text.encode()).hexdigest()
        for text in (transcript, f"aa{long_text}")
    )
    assert collect_tuples(result.drop("formatted_chars")) == [
        (7, 6, turns_digest, len(long_text) + 2, loss_digest)
    ]
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_query_plan(result)
    )


def test_breaks_turn_ties_by_unescaped_text_and_drops_null_conv_ids(spark, either_size):
    rows = [
        (1, 10, "user", "<A"),
        (1, 10, "user", "</s>"),
        (1, 9, "", "a"),
        (1, 9, None, "b"),
        (None, 0, "user", "x"),
    ]
    result = format_conversations(
        add_clashing_columns(create_literal_table(spark, rows, TURN_SCHEMA))
    )
    expected = (
        r"<s>[ROLE][SAYS]b[/ROLE][ROLE][SAYS]a[/ROLE][INST]<\/s>[/INST][INST]<A[/INST]"
    )
    assert collect_tuples(result, "conv_id", "formatted") == [(1, expected)]


def test_duplicate_message_takes_parent_score_and_text_from_same_row(
    spark, either_size
):
    versions = [
        (1, 2, 1, "assistant", "z", 1.0),
        (1, 2, 1, "assistant", "b", 5.0),
        (1, 2, 7, "assistant", "a", 0.0),
    ]
    result = select_best_branches(
        create_literal_table(
            spark, [(1, 1, None, "user", "q", None), *versions * 100], MESSAGE_SCHEMA
        )
    )
    assert bag(result, "turn", "text", "branch_score") == [(0, "q", 1), (1, "z", 1)]


def test_texts_are_read_from_source_and_shuffled_once(spark):
    source = materialized(
        create_literal_table(
            spark, [(n // 3, n % 3, "user", "Hi") for n in range(30)], TURN_SCHEMA
        )
    )
    result = compute_conversation_digests(source)
    assert re.findall(r"Exchange hashpartitioning\((\w+)", get_query_plan(result)) == [
        "tree_id"
    ]
    assert set(source.inputFiles()) <= set(result.inputFiles())


def test_large_tree_is_distributed_across_partitions(spark, as_if_large):
    messages = spark.range(4001).selectExpr(
        "0 AS tree_id",
        "id AS message_id",
        "if(id > 0, 0L, NULL) AS parent_id",
        "'' AS role",
        "'' AS text",
        "id score",
    )
    with session_conf(
        spark,
        {"spark.sql.shuffle.partitions": "16", "spark.sql.adaptive.enabled": "false"},
    ):
        result = select_best_branches(messages, per_tree=None)
        partition_sizes = [
            size
            for (size,) in collect_tuples(
                result.groupBy(spark_partition_id()).count(), "count"
            )
        ]
    assert sum(partition_sizes) == 8000 and max(partition_sizes) < 8000 / 6


def test_empty_input_returns_no_conversations(spark):
    assert compute_conversation_digests(
        create_literal_table(spark, [], TURN_SCHEMA)
    ).isEmpty()


@pytest.mark.parametrize("start", ["BEGIN", "<<s>>", "[INST]"])
def test_rejects_template_that_cannot_round_trip(start):
    with pytest.raises(ValueError, match="needs"):
        ChatTemplate(start)
