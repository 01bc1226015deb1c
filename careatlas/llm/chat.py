"""Format conversations as training texts with a loss mask, and parse them back, using only built-in Spark functions."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from careatlas.functions.columns import (
    ColumnOrName,
    as_column,
    evaluate_once,
    case_when,
)
from careatlas.llm.reply_trees import (
    RANKED_BRANCH_COLUMNS,
    ReplyTrees,
    build_reply_chains,
    build_reply_trees,
    build_branch_tables,
)

# Brackets are only allowed at the ends, so concatenating text with a control string cannot form another one.
_CONTROL_STRING_PATTERN = re.compile(r"[<\[][^<>\[\]\\]+[>\]]")


class RoleMarkers(NamedTuple):
    role: str
    opening: str
    closing: str


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings that delimit turns: ``<s>[INST]Hello[/INST][ANSWER]Hi</s>``.

    A role not listed in ``marks`` is written between the first two ``other_role`` markers, and the third ends its turn.
    Control strings inside a text are escaped with a backslash after the opening bracket (``<\\/s>``); those already
    escaped get one more backslash. All other text is unchanged.
    """

    start: str = "<s>"
    marks: tuple[RoleMarkers, ...] = (
        RoleMarkers("system", "[SYSTEM]", "[/SYSTEM]"),
        RoleMarkers("user", "[INST]", "[/INST]"),
        RoleMarkers("assistant", "[ANSWER]", "</s>"),
    )
    other_role: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        if not all(map(_CONTROL_STRING_PATTERN.fullmatch, self.control_strings)):
            raise ValueError(
                "a control string needs a bracket at each end, and no bracket or backslash between them"
            )
        if (
            len(
                {
                    self.start,
                    self.other_role[0],
                    *(markers.opening for markers in self.marks),
                }
            )
            < len(self.marks) + 2
        ):
            raise ValueError("every role needs an opening of its own")

    @property
    def control_strings(self) -> list[str]:
        return sorted(
            {
                self.start,
                *self.other_role,
                *(marker for _, *pair in self.marks for marker in pair),
            }
        )

    def _backslash_place(self, backslash: str) -> str:
        """Build a regex matching a control string's opening bracket (group 1) followed by ``backslash``."""
        suffixes = "|".join(
            rf"(?<={re.escape(marker[0])})\\*+{re.escape(marker[1:])}"
            for marker in self.control_strings
        )
        return rf"([<\[])(?={suffixes}){backslash}"

    def escaped(self, text: Column) -> Column:
        return regexp_replace(text, self._backslash_place(""), r"$1\\")

    def unescaped(self, text: Column) -> Column:
        return regexp_replace(text, self._backslash_place(r"\\"), "$1")

    def opening(self, role: Column) -> Column:
        fallback = concat(
            lit(self.other_role[0]), self.escaped(role), lit(self.other_role[1])
        )
        return case_when(
            [(role == markers.role, markers.opening) for markers in self.marks],
            fallback,
        )

    def closing(self, role: Column) -> Column:
        return case_when(
            [(role == markers.role, markers.closing) for markers in self.marks],
            self.other_role[2],
        )

    def turns(self, formatted: ColumnOrName) -> Column:
        """Parse a formatted conversation back into an array of ``(role, text)`` structs."""
        pairs = [
            *((markers.opening, markers.closing) for markers in self.marks),
            self.other_role[::2],
        ]
        turn_regex = "(?s)" + "|".join(
            f"{re.escape(opening)}.*?{re.escape(closing)}" for opening, closing in pairs
        )
        other_role_regex = "(?s){}(.*?){}(.*){}".format(
            *map(re.escape, self.other_role)
        )

        def parse_turn(turn: Column) -> Column:
            def extract_body(markers: RoleMarkers) -> Column:
                return substring(
                    turn,
                    len(markers.opening) + 1,
                    length(turn) - len(markers.opening + markers.closing),
                )

            other_role, other_text = (
                regexp_extract(turn, other_role_regex, group) for group in (1, 2)
            )
            cases = [
                (turn.startswith(markers.opening), markers) for markers in self.marks
            ]
            role = case_when(
                [(condition, markers.role) for condition, markers in cases],
                self.unescaped(other_role),
            )
            text = case_when(
                [(condition, extract_body(markers)) for condition, markers in cases],
                other_text,
            )
            return struct(role.alias("role"), self.unescaped(text).alias("text"))

        return transform(regexp_extract_all(formatted, lit(turn_regex), 0), parse_turn)

    def masked_texts(self, formatted: ColumnOrName, loss_spans: ColumnOrName) -> Column:
        """Return the unescaped text of each loss span. Slicing by byte offset avoids scanning up to each span."""

        def extract_span(content: Column, span: Column) -> Column:
            return self.unescaped(
                substring(content, span["byte_start"] + 1, span["byte_length"]).cast(
                    "string"
                )
            )

        raw_bytes = as_column(formatted).cast("binary")
        return evaluate_once(
            raw_bytes,
            lambda content: transform(
                loss_spans, lambda span: extract_span(content, span)
            ),
        )


def format_turns(
    turns: DataFrame, group_cols: Sequence[str], template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Aggregate ``turn``, ``role`` and ``text`` by ``group_cols`` into ``formatted`` and ``loss_spans``.

    A loss span covers the escaped text of one trained turn: ``start`` (zero-based) and ``length`` are in code points,
    ``byte_start`` and ``byte_length`` in UTF-8 bytes. Null roles and texts are treated as empty. Ties on ``turn`` are
    broken by role and text. Each conversation becomes a single value, which Spark limits to 2 GiB.
    """
    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    escaped_turns = turns.select(
        *group_cols, "turn", role.alias("role"), template.escaped(text).alias("body")
    )
    opening = template.opening(col("role"))
    body = col("body")
    closing = template.closing(col("role"))

    window = (
        Window.partitionBy(*group_cols)
        .orderBy("turn", "role", "body")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    span_fields = []
    for prefix, size in (("", length), ("byte_", octet_length)):
        end_of_turn = size(lit(template.start)) + F.sum(
            size(opening) + size(body) + size(closing)
        ).over(window)
        start = (end_of_turn - size(closing) - size(body)).cast("int")
        span_fields += [
            start.alias(f"{prefix}start"),
            size(body).alias(f"{prefix}length"),
        ]
    segment = struct(
        row_number().over(window).alias("place"),
        concat(opening, body, closing).alias("content"),
        when(
            col("role").isin(list(template.trained_roles)), struct(*span_fields)
        ).alias("span"),
    )
    segments = sort_array(collect_list("piece"))
    return (
        escaped_turns.select(*group_cols, segment.alias("piece"))
        .groupBy(*group_cols)
        .agg(
            concat_ws("", lit(template.start), segments["content"]).alias("formatted"),
            array_compact(segments["span"]).alias("loss_spans"),
        )
    )


def format_reply_trees(
    messages: DataFrame,
    per_tree: int | None = 1,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Return ``(tree_id, leaf_id, branch_rank, branch_score, formatted, loss_spans)`` for each tree's best branches.

    See ``select_best_branches`` and ``format_turns`` for how malformed rows are handled. Empty input yields no rows.
    """
    return _format_branches(build_reply_trees(messages), per_tree, template)


def format_conversations(
    conversations: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format ``(conv_id, turn, role, text)`` rows as single-branch trees into ``(conv_id, formatted, loss_spans)``.

    See ``build_reply_chains`` and ``format_turns`` for how malformed rows are handled. Empty input yields no rows.
    """
    formatted = _format_branches(build_reply_chains(conversations), 1, template)
    return formatted.select(col("tree_id").alias("conv_id"), "formatted", "loss_spans")


def _format_branches(
    trees: ReplyTrees, per_tree: int | None, template: ChatTemplate
) -> DataFrame:
    tables = (
        turns.withColumn("turn", struct("turn", "part"))
        for turns in build_branch_tables(trees, per_tree)
    )
    formatted = reduce(
        DataFrame.union,
        (format_turns(turns, RANKED_BRANCH_COLUMNS, template) for turns in tables),
    )
    # Cast after aggregating: a double among the grouping keys would force a second shuffle of the texts.
    return formatted.withColumn("branch_score", col("branch_score").cast("double"))
