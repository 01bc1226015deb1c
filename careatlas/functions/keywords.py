"""Keyword-based classification of a label column using a ``RuleSet``."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array_distinct, lit

from careatlas.functions.columns import (
    ColumnOrName,
    evaluate_once,
    case_when,
    collect_matching_names,
    reusable,
)
from careatlas.functions.text import folded, lowercase_for_alphabet
from careatlas.rules import OTHER_GROUP, RuleSet


@reusable
def matching_form(label: ColumnOrName, rules: RuleSet) -> Column:
    """Normalize the label for matching against the rule keywords."""
    if rules.fold:
        return folded(label)
    return lowercase_for_alphabet(
        label, "".join(keyword for _, keywords in rules.ordered for keyword in keywords)
    )


def _build_rule_conditions(text: Column, rules: RuleSet) -> list[tuple[Column, str]]:
    return [
        (reduce(operator.or_, map(text.contains, keywords), lit(False)), group)
        for group, keywords in rules.ordered
    ]


@reusable
def group_of(label: ColumnOrName, rules: RuleSet) -> Column:
    """Return the group of the first matching rule, or ``Autres`` if no rule matches or the label is null."""
    normalized = matching_form(label, rules)
    return evaluate_once(
        normalized,
        lambda text: case_when(_build_rule_conditions(text, rules), OTHER_GROUP),
    )


@reusable
def matching_groups(label: ColumnOrName, rules: RuleSet) -> Column:
    """Return the distinct groups of all rules that match the label, in rule order."""
    normalized = matching_form(label, rules)
    return evaluate_once(
        normalized,
        lambda text: array_distinct(
            collect_matching_names(_build_rule_conditions(text, rules))
        ),
    )
