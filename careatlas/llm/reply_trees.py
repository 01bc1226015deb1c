"""Extract conversations from reply trees: find all root-to-leaf paths with self-joins and select the best per tree.

The messages table has ``tree_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``. Paths are built
and ranked using only ids and scores; the texts are joined last. Only built-in Spark functions are used.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    desc,
    inline,
    lag,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
)

from careatlas.operators.skew import (
    HOT_KEY_ROWS_CONF,
    composite_key_salted_join,
    lookup_join,
)
from careatlas.session import materialized

BRANCH_KEY = ["tree_id", "leaf_id"]
RANKED_BRANCH_COLUMNS = [*BRANCH_KEY, "branch_rank", "branch_score"]
_MESSAGE_KEY = ["tree_id", "message_id"]


class ReplyTrees(NamedTuple):
    """Tree structure and message contents as separate tables, both keyed by ``tree_id`` and ``message_id``."""

    links: DataFrame  # One row per message: ``parent_id``, ``score`` and ``n_rows``, its row count in ``contents``.
    contents: DataFrame  # A ``content`` struct with a role and a text.
    spoken: Column  # Aggregate expression that collects a message's contents into the array to be formatted.


def build_reply_trees(messages: DataFrame) -> ReplyTrees:
    """Build reply trees from a table of messages.

    Rows with a null tree or message id are dropped. Rows that share both ids are deduplicated, keeping the first when
    ordered by parent, score, role and text. Non-finite scores become null.
    """
    rows = messages.dropna(subset=_MESSAGE_KEY)
    link = struct("parent_id", col("score").try_cast("decimal(27,9)").alias("score"))
    links = rows.groupBy(*_MESSAGE_KEY).agg(
        F.min(link).alias("link"), count("*").alias("n_rows")
    )
    contents = rows.select(
        *_MESSAGE_KEY, struct(link.alias("link"), "role", "text").alias("content")
    )
    return ReplyTrees(
        links.select(*_MESSAGE_KEY, "link.*", "n_rows"),
        contents,
        array(F.min("content")),
    )


def build_reply_chains(conversations: DataFrame) -> ReplyTrees:
    """Convert ``(conv_id, turn, role, text)`` rows into linear trees in which each turn replies to the previous one.

    Null turns sort first. Rows with the same turn are all kept, ordered by role and text. Rows with a null ``conv_id``
    are dropped.
    """
    rows = conversations.dropna(subset="conv_id").selectExpr(
        "conv_id AS tree_id",
        "coalesce(string(turn), '') AS message_id",
        "turn",
        "struct(role, text) AS content",
    )
    turns = rows.groupBy(*_MESSAGE_KEY, "turn").agg(count("*").alias("n_rows"))
    parent = lag("message_id").over(
        Window.partitionBy("tree_id").orderBy("turn", "message_id")
    )
    links = turns.select(
        *_MESSAGE_KEY,
        parent.alias("parent_id"),
        lit(None).cast("decimal").alias("score"),
        "n_rows",
    )
    return ReplyTrees(links, rows.drop("turn"), sort_array(collect_list("content")))


def find_root_to_leaf_paths(links: DataFrame) -> DataFrame:
    """Return ``(tree_id, leaf_id, message_id, height)`` for each leaf and its ancestors, with the leaf at height 0.

    ``links`` has one row per message, with its ``parent_id``. A path ends at a message with no parent, or with the id
    of a missing parent. Paths are built by pointer jumping: each self-join doubles both the path length and the jump
    distance, so a depth of 1,000 takes ten joins. Completed paths are excluded from later joins. Replies that lead
    into a cycle have no root and produce no path.
    """
    replies = links.dropna(subset="parent_id")
    parents = replies.select("tree_id", col("parent_id").alias("message_id")).distinct()
    leaves = links.join(parents, _MESSAGE_KEY, "left_anti")
    # Rows with a height are steps on the path from leaf ``origin``; the rest are jumps from ``origin`` to an ancestor.
    is_step = col("height").isNotNull()
    active = materialized(
        leaves.selectExpr(
            "tree_id", "message_id AS origin", "message_id", "0L AS height"
        ).union(replies.selectExpr("tree_id", "message_id", "parent_id", "NULL"))
    )
    steps = active.filter(is_step)
    jumps = active.filter(~is_step)
    jump_distance, prev_n_jumps = 1, None
    # An unchanged count means no jump passed a root, so all remaining jumps lead into cycles.
    while (n_jumps := jumps.count()) not in (0, prev_n_jumps):
        ancestors = jumps.selectExpr(
            "tree_id", "origin AS message_id", "message_id AS above"
        )
        extended = materialized(lookup_join(active, ancestors, _MESSAGE_KEY))
        new_rows = extended.selectExpr(
            "tree_id",
            "origin",
            "above AS message_id",
            f"height + {jump_distance} AS height",
        )
        active = new_rows.union(extended.filter(is_step).select(new_rows.columns))
        steps = steps.union(new_rows.filter(is_step))
        jumps = new_rows.filter(~is_step)
        jump_distance = 2 * jump_distance
        prev_n_jumps = n_jumps

    acyclic_steps = (
        lookup_join(steps, jumps, ["tree_id", "origin"], "left_anti")
        if n_jumps
        else steps
    )
    return acyclic_steps.withColumnRenamed("origin", "leaf_id")


def _select_branch_turns(links: DataFrame, per_tree: int | None) -> DataFrame:
    """Return the ``message_id`` at each ``turn`` of the top-ranked branches."""
    paths = materialized(
        lookup_join(
            find_root_to_leaf_paths(links),
            links.select(*_MESSAGE_KEY, "score"),
            _MESSAGE_KEY,
        )
    )
    branches = paths.groupBy(*BRANCH_KEY).agg(
        avg("score").alias("branch_score"), count("*").alias("n_turns")
    )
    rank_window = Window.partitionBy("tree_id").orderBy(
        desc("branch_score"), desc("n_turns"), "leaf_id"
    )
    ranked = branches.withColumn("branch_rank", row_number().over(rank_window))
    selected = materialized(
        ranked if per_tree is None else ranked.filter(col("branch_rank") <= per_tree)
    )
    return lookup_join(paths, selected, BRANCH_KEY).selectExpr(
        *RANKED_BRANCH_COLUMNS, "n_turns - 1 - height AS turn", "message_id"
    )


def _attach_contents_by_tree(
    turns: DataFrame, contents: DataFrame, spoken: Column
) -> DataFrame:
    """Attach message contents to turns with a union and an aggregation.

    Unlike a join, this keeps each tree in one partition, so its branches can be formatted without another shuffle.
    """
    positions = turns.select(
        *_MESSAGE_KEY,
        struct("leaf_id", "branch_rank", "branch_score", "turn").alias("place"),
    )
    combined = contents.unionByName(positions, allowMissingColumns=True).repartition(
        "tree_id"
    )
    messages = combined.groupBy(*_MESSAGE_KEY).agg(
        spoken.alias("spoken"), collect_list("place").alias("places")
    )
    return messages.select("tree_id", "spoken", inline("places"))


def _attach_contents_by_message(
    turns: DataFrame, contents: DataFrame, spoken: Column
) -> DataFrame:
    # Never broadcast the texts: their size on disk is a poor estimate of their size in memory.
    return composite_key_salted_join(
        turns,
        contents.groupBy(*_MESSAGE_KEY).agg(spoken.alias("spoken")).hint("merge"),
        _MESSAGE_KEY,
    )


def build_branch_tables(trees: ReplyTrees, per_tree: int | None = 1) -> list[DataFrame]:
    """Return the rows of ``select_best_branches``, with each row's index within its turn as ``part``.

    Each tree appears in exactly one of the returned tables. The texts of a typical tree are shuffled once, to a single
    task. Trees whose row count reaches the hot-key threshold are partitioned by message instead and returned as a
    second table.
    """
    links = materialized(trees.links)
    inputs = _select_branch_turns(links, per_tree), trees.contents
    hot_key_threshold = int(links.sparkSession.conf.get(*HOT_KEY_ROWS_CONF))
    tree_sizes = links.groupBy("tree_id").agg(F.sum("n_rows").alias("n_rows"))
    hot_trees = materialized(
        tree_sizes.filter(col("n_rows") >= hot_key_threshold).select("tree_id")
    )
    if hot_trees.isEmpty():
        with_contents = [_attach_contents_by_tree(*inputs, trees.spoken)]
    else:
        with_contents = [
            attach(
                *(lookup_join(df, hot_trees, ["tree_id"], how) for df in inputs),
                trees.spoken,
            )
            for attach, how in (
                (_attach_contents_by_tree, "left_anti"),
                (_attach_contents_by_message, "left_semi"),
            )
        ]
    exploded = (
        table.select("*", posexplode("spoken").alias("part", "said"))
        for table in with_contents
    )
    return [
        table.select(*RANKED_BRANCH_COLUMNS, "turn", "part", "said.role", "said.text")
        for table in exploded
    ]


def select_best_branches(messages: DataFrame, per_tree: int | None = 1) -> DataFrame:
    """Return ``(tree_id, leaf_id, branch_rank, branch_score, turn, role, text)`` for each tree's top-ranked branches.

    Keeps ``per_tree`` branches per tree, or all of them if it is ``None``. A branch's score is the mean of its message
    scores, taken to nine decimal places and ignoring null and non-finite values. Unscored branches rank last; ties go
    to the longer branch and then to the smaller leaf id. A message whose parent is missing is treated as a root. See
    ``build_reply_trees`` for how duplicate rows and null ids are handled.
    """
    return reduce(
        DataFrame.union, build_branch_tables(build_reply_trees(messages), per_tree)
    ).drop("part")
