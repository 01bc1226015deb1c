"""Keyword suggestions for labels that the rules classify as ``Autres`` or match only as a false positive.

Suggestions are meant for manual review; ``apply_suggestions`` adds the accepted ones to the rules. All processing
runs on distinct labels and their tokens, with no pairwise label comparison.
"""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from collections.abc import Callable, Iterable
from functools import cache

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    desc,
    least,
    length,
    lit,
    nullif,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    struct,
    translate,
    when,
)

from careatlas.functions.columns import case_when
from careatlas.functions.keywords import group_of
from careatlas.functions.text import ascii_spellings, folded, lowered, stripped
from careatlas.operators.labels import count_labels
from careatlas.operators.relational import union_all
from careatlas.rules import OTHER_GROUP, RuleSet
from careatlas.session import materialized

# Keywords with at most this many letters are treated as acronyms and are only valid as whole-word matches.
_MAX_ACRONYM_LENGTH = 4
_LETTER_PATTERN = r"[\p{L}\p{M}]"
# Minimum share of the validly classified rows containing a word that a group needs for the word to be suggested.
_MIN_AGREEMENT = 0.9

_LABEL_COLUMNS = ("source", "label", "nb", "issue", "current_group")


@cache
def _accent_insensitive_pattern(plain: str) -> str:
    accented = "".join(
        c
        for c, spelling in ascii_spellings().items()
        if c <= "\xff" and spelling == plain
    )
    return rf"[{plain}{accented}]\p{{M}}*"


def _spelling_variants_pattern(keyword: str) -> str:
    """Build a regex that matches the keyword regardless of accents, spacing, apostrophes, dots or plurals."""
    unaccented = "".join(
        c
        for c in unicodedata.normalize("NFKD", keyword)
        if not unicodedata.combining(c)
    )
    word_patterns = [
        r"\.?".join(map(_accent_insensitive_pattern, word))
        for word in re.findall(r"\w+", unaccented)
    ]
    return r"s?[\s\h.'’-]*".join(word_patterns)


def _build_rule_patterns(
    rules: RuleSet, to_regex: Callable[[str], str]
) -> dict[str, str]:
    """Build one keyword regex per group. Acronyms do not match inside longer words."""

    def build_keyword_pattern(keyword: str) -> str:
        is_acronym = sum(map(str.isalpha, keyword)) <= _MAX_ACRONYM_LENGTH
        return (
            f"(?<!{_LETTER_PATTERN}){to_regex(keyword)}(?=s?(?!{_LETTER_PATTERN}))"
            if is_acronym
            else to_regex(keyword)
        )

    patterns = defaultdict(list)
    for group, keywords in rules.ordered:
        patterns[group] += map(build_keyword_pattern, keywords)
    return {group: "|".join(alternatives) for group, alternatives in patterns.items()}


def _suggestion_struct(
    keyword: Column, group: Column, basis: Column, agreement: Column | None = None
) -> Column:
    return struct(
        keyword.alias("keyword"),
        group.alias("suggested_group"),
        basis.alias("basis"),
        lit(agreement).cast("double").alias("agreement"),
    )


def diagnosed_labels(rows: DataFrame, rules: RuleSet) -> DataFrame:
    """Return each label with its ``words``, its ``issue`` if any, and any ``proposal`` derived from the rules.

    The proposal is the first keyword that matches the label in any spelling variant. Its basis is ``spelling`` if
    the variant is new, or ``rule_order`` if the keyword already matches but a false positive takes precedence.
    """
    text = col("text")
    group = col("current_group")
    exact_patterns = _build_rule_patterns(rules, re.escape)
    is_valid_match = case_when(
        [
            (group == name, text.rlike(pattern))
            for name, pattern in exact_patterns.items()
        ],
        False,
    )

    def build_proposal_case(group_name: str, pattern: str) -> tuple[Column, Column]:
        basis = when(text.rlike(exact_patterns[group_name]), "rule_order").otherwise(
            "spelling"
        )
        return text.rlike(pattern), _suggestion_struct(
            regexp_extract(text, pattern, 0), lit(group_name), basis
        )

    # Accent folding drops typographic apostrophes, which would merge an elided article with the next word.
    normalize = folded if rules.fold else lowered
    words = regexp_extract_all(
        normalize(translate("label", "’ʼ‘", "   ")), lit(f"{_LETTER_PATTERN}{{2,}}"), 0
    )
    return (
        count_labels(rows, rules)
        .dropna(subset="label")
        .withColumns(
            {"text": normalize("label"), "current_group": group_of("label", rules)}
        )
        .select(
            "label",
            "nb",
            when(group == OTHER_GROUP, "unmatched")
            .when(~is_valid_match, "accidental")
            .alias("issue"),
            "current_group",
            "text",
            array_distinct(words).alias("words"),
            case_when(
                build_proposal_case(*rule)
                for rule in _build_rule_patterns(
                    rules, _spelling_variants_pattern
                ).items()
            ).alias("proposal"),
        )
    )


def _suggest_from_label_words(diagnosed_df: DataFrame) -> DataFrame:
    """Select the best keyword for each label that has an issue but no rule-based proposal.

    Validly classified labels are the reference set. A word that occurs mostly in one of their groups is suggested
    for that group as a ``shared_word``; words spread across groups are ignored. Otherwise, the word that is absent
    from the reference set and covers the most rows is suggested as a ``new_group``. Short words rank last because
    they cause false positives. A label with no usable word falls back to ``whole_label``, or ``no_keyword`` if blank.
    """
    is_valid_match = col("issue").isNull()
    words_df = diagnosed_df.select(
        "*", posexplode("words").alias("place", "word")
    ).withColumn("stem", folded("word"))
    group_counts_df = words_df.groupBy("source", "stem", "current_group").agg(
        F.sum(when(is_valid_match, col("nb"))).alias("sound"),
        F.sum(when(~is_valid_match, col("nb"))).alias("open"),
    )
    word_stats_df = group_counts_df.groupBy("source", "stem").agg(
        F.max(struct("sound", "current_group"))["current_group"].alias("usual_group"),
        (F.max("sound") / F.sum("sound")).alias("agreement"),
        F.sum("open").alias("reach"),
    )

    word = col("word")
    agreement = col("agreement")
    proposal = when(
        agreement.isNull(), _suggestion_struct(word, word, lit("new_group"))
    ).otherwise(
        _suggestion_struct(word, col("usual_group"), lit("shared_word"), agreement)
    )
    # Break ties by earliest position, since French labels put the subject first.
    ranking_key = struct(
        least(length(word), lit(_MAX_ACRONYM_LENGTH + 1)),
        "agreement",
        "reach",
        -col("place"),
    )
    needs_proposal = ~is_valid_match & col("proposal").isNull()
    eligible_words_df = word_stats_df.filter(
        agreement.isNull() | (agreement >= _MIN_AGREEMENT)
    )
    word_candidates_df = (
        words_df.filter(needs_proposal)
        .join(eligible_words_df, ["source", "stem"])
        .withColumns({"proposal": proposal, "merit": ranking_key})
    )

    whole_label = nullif(stripped("text"), lit(""))
    fallback = _suggestion_struct(
        whole_label,
        whole_label,
        when(whole_label.isNull(), "no_keyword").otherwise("whole_label"),
    )
    candidates_df = union_all(
        [
            word_candidates_df,
            diagnosed_df.filter(needs_proposal).withColumn("proposal", fallback),
        ]
    )
    return candidates_df.groupBy(*_LABEL_COLUMNS).agg(
        F.max(struct("merit", "proposal"))["proposal"].alias("proposal")
    )


def suggest_keywords(diagnosed_df: DataFrame) -> DataFrame:
    """Suggest keywords and groups for labels with an issue, given ``diagnosed_labels`` outputs unioned by ``source``.

    Each label counts only towards its best keyword, so ``nb_rows`` is the number of rows that the keyword would fix,
    and its sum is the total number of rows with an issue.
    """
    diagnosed_df = materialized(diagnosed_df)
    rule_proposals_df = diagnosed_df.dropna(subset=["issue", "proposal"]).select(
        *_LABEL_COLUMNS, "proposal"
    )
    return (
        rule_proposals_df.union(_suggest_from_label_words(diagnosed_df))
        .groupBy("source", "issue", "current_group", "proposal")
        .agg(
            count("*").alias("nb_labels"),
            F.sum("nb").alias("nb_rows"),
            F.max(struct("nb", "label"))["label"].alias("example_label"),
        )
        .select(
            "source",
            "issue",
            "current_group",
            "proposal.*",
            "nb_labels",
            "nb_rows",
            "example_label",
        )
        .orderBy("source", desc("nb_rows"), "keyword")
    )


def apply_suggestions(rules: RuleSet, suggestions: Iterable[Row]) -> RuleSet:
    """Extend ``rules`` with ``suggest_keywords`` rows, inserting false-positive fixes before the offending rule."""
    for row in suggestions:
        if row.keyword is not None:
            before_group = row.current_group if row.issue == "accidental" else None
            rules = rules.extended({row.suggested_group: [row.keyword]}, before_group)
    return rules
