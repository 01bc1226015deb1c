"""Reports that evaluate the keyword classification rules against labels nationwide."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from careatlas.operators import labels, suggestions
from careatlas.operators.relational import union_with_label
from careatlas.queries import sql_fragments as sql
from careatlas.rules import (
    ACTIVITY_RULES,
    EQUIPMENT_RULES,
    FACILITY_RULES,
    LEGACY_ACTIVITY_RULES,
    LEGACY_EQUIPMENT_RULES,
    RuleSet,
)
from careatlas.sources.tables import read_input

_RULES = {
    "facilities": FACILITY_RULES,
    "equipment": EQUIPMENT_RULES,
    "activities": ACTIVITY_RULES,
}
_LEGACY_RULES = {
    "equipment": LEGACY_EQUIPMENT_RULES,
    "activities": LEGACY_ACTIVITY_RULES,
}


def _union_source_reports(
    spark: SparkSession,
    data_dir: str,
    report: Callable[[DataFrame, RuleSet], DataFrame],
) -> DataFrame:
    reports = {
        source: report(read_input(spark, data_dir, f"raw_{source}"), rules)
        for source, rules in _RULES.items()
    }
    return union_with_label(reports, "source")


def _label_counts_sql(source: str) -> str:
    return f"(SELECT {_RULES[source].label_column} AS label, count(*) AS nb FROM raw_{source} GROUP BY 1)"


def classify_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how the current and legacy rules classify each equipment and activity label."""
    comparisons = {
        source: labels.compare_rules(
            read_input(spark, data_dir, f"raw_{source}"), _RULES[source], legacy_rules
        )
        for source, legacy_rules in _LEGACY_RULES.items()
    }
    return union_with_label(comparisons, "source")


CLASSIFY_LEGACY_SQL = " UNION ALL ".join(
    f"""
    SELECT '{source}' AS source, label, {sql.classify_label("label", _RULES[source])} AS groupe,
        {sql.classify_label("label", legacy_rules)} AS groupe_legacy, groupe <> groupe_legacy AS changed, nb
    FROM {_label_counts_sql(source)}"""
    for source, legacy_rules in _LEGACY_RULES.items()
)


def label_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find labels that match no keyword rule or more than one."""
    return _union_source_reports(spark, data_dir, labels.unclear_labels)


LABEL_RULE_AUDIT_SQL = " UNION ALL ".join(
    f"""
    SELECT '{source}' AS source, label, {sql.classify_label("label", rules)} AS groupe,
        {sql.matching_groups("label", rules)} AS matched_groups, nb
    FROM {_label_counts_sql(source)} WHERE label IS NOT NULL AND len(matched_groups) <> 1"""
    for source, rules in _RULES.items()
)


def suggest_keyword_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest keywords and groups for labels that default to ``Autres`` or have only spurious matches."""
    return suggestions.suggest_keywords(
        _union_source_reports(spark, data_dir, suggestions.diagnosed_labels)
    )
