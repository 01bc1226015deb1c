"""Diagnostic reports for maintaining the keyword rules.

Each report first aggregates an extract by label, so rules are evaluated once per label rather than per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, get, lit, size

from careatlas.functions.keywords import group_of, matching_groups
from careatlas.operators.relational import with_computed
from careatlas.rules import OTHER_GROUP, RuleSet


def count_labels(rows: DataFrame, rules: RuleSet) -> DataFrame:
    """Return the row count ``nb`` for each distinct ``label`` in the rules' label column, including null."""
    return rows.groupBy(col(rules.label_column).alias("label")).agg(
        count("*").alias("nb")
    )


def compare_rules(rows: DataFrame, rules: RuleSet, legacy_rules: RuleSet) -> DataFrame:
    """Classify each label under both rule sets and flag those whose group differs."""
    return (
        count_labels(rows, rules)
        .withColumns(
            {
                "groupe": group_of("label", rules),
                "groupe_legacy": group_of("label", legacy_rules),
            }
        )
        .selectExpr(
            "label",
            "groupe",
            "groupe_legacy",
            "groupe <> groupe_legacy AS changed",
            "nb",
        )
    )


def unclear_labels(rows: DataFrame, rules: RuleSet) -> DataFrame:
    """Return labels that match no rule, or that match several and so depend on rule order."""
    first_match = coalesce(get("matched_groups", 0), lit(OTHER_GROUP))
    return (
        count_labels(rows, rules)
        .dropna(subset="label")
        .transform(with_computed, "matched_groups", matching_groups("label", rules))
        .filter(size("matched_groups") != 1)
        .select("label", first_match.alias("groupe"), "matched_groups", "nb")
    )
