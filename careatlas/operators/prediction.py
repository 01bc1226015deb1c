"""Imputation of missing values in the extracts, using models trained on rows where the value is present.

Both models hold out facilities whose id ends in 0 or 5 (about 20%) for evaluation. They add ``held_out``
and ``predicted`` to every row; ``predicted`` is null only if there is no training data.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    explode,
    explode_outer,
    expm1,
    expr,
    greatest,
    inline,
    least,
    lit,
    log1p,
    octet_length,
    percentile_approx,
    regexp_extract_all,
    struct,
    substring,
    try_divide,
    when,
)

from careatlas.functions.numbers import number
from careatlas.functions.text import folded
from careatlas.operators.relational import union_all
from careatlas.operators.skew import lookup_join
from careatlas.schemas import FACILITY_ID
from careatlas.session import checkpoint_to_shared_dir, materialized

SERVICE_LABELS = ("libde", "libta", "libclient")

# Smoothing pseudo-count per word, distributed across categories in proportion to their frequency.
_PRIOR_USES = 10
# Memory overhead per score or weight (excluding strings), score budget per task, and broadcast budget.
_BYTES_PER_SCORE = 100
_SCORE_BYTES_PER_TASK = 48 * 1024**2
_COMMON_VOTE_BYTES = 8 * 1024**2

_BACKFITTING_SWEEPS = 2
# Regularization: shrink each label's effect as if this many extra rows with zero effect had been observed.
_PRIOR_ROWS = 2
_LARGEST_LOGARITHM = 700.0


def is_held_out() -> Column:
    return coalesce(substring(FACILITY_ID, -1, 1).isin("0", "5"), lit(False))


def with_predicted_category(facilities: DataFrame) -> DataFrame:
    """Predict the broad category ``libcategagretab`` with naive Bayes on the words in both name columns.

    The model is a table with one row per word, however rare. Each distinct pair of names is scored by a join.
    """
    name = concat_ws(" ", "rs", "rslongue").alias("_name")
    rows = facilities.withColumn("held_out", is_held_out())
    training_label = when(~col("held_out"), col("libcategagretab")).alias("category")
    # Add an empty token to every name; its weight encodes the class prior.
    words = array_union(
        regexp_extract_all(folded("_name"), lit("[a-z0-9]+"), 0), array(lit(""))
    )
    names = materialized(
        rows.groupBy(name, training_label).count().withColumn("words", words)
    )

    weights = _get_name_weights(names, materialized(_compute_word_weights(names)))
    scores = weights.groupBy("_name", "category").agg(F.sum("weight").alias("score"))
    predictions = scores.groupBy("_name").agg(
        F.max(struct("score", "category"))["category"].alias("predicted")
    )
    return lookup_join(
        rows.select("*", name), materialized(predictions), ["_name"], "left"
    ).select(*rows.columns, "predicted")


def _get_name_weights(names: DataFrame, model: DataFrame) -> DataFrame:
    """Return ``(_name, category, weight)`` for each word weight of each distinct name, partitioned by name.

    Each name expands to one score per category, which Spark cannot infer from the shuffle size, so the
    partition count is derived from the estimated size of the scores. Only the few weights of rare words are
    shuffled with the names; those of common words are broadcast and joined afterwards.
    """
    categories = model.filter("word = ''").select(inline("votes"))
    nb_categories, category_bytes = _count_rows_and_bytes(categories, "category")
    nb_names, name_bytes = _count_rows_and_bytes(names, "_name")
    bytes_per_name = category_bytes + nb_categories * _BYTES_PER_SCORE
    min_partitions = math.ceil(
        (nb_names * bytes_per_name + nb_categories * name_bytes) / _SCORE_BYTES_PER_TASK
    )
    nb_partitions = max(
        min_partitions, names.sparkSession.sparkContext.defaultParallelism
    )

    top_words = model.orderBy(desc("uses"), "word").limit(
        1 + _COMMON_VOTE_BYTES // max(bytes_per_name, 1024)
    )
    common_weights = broadcast(
        materialized(top_words.selectExpr("word", "votes AS common_votes"))
    )
    distinct_names = (
        names.select("_name", "words").repartition(nb_partitions, "_name").distinct()
    )
    rare_words = distinct_names.select("_name", explode("words").alias("word")).join(
        common_weights, "word", "left_anti"
    )
    combined = union_all(
        [
            distinct_names,
            lookup_join(rare_words, model, ["word"]).select("_name", "votes"),
        ]
    )
    exploded = combined.repartition(nb_partitions, "_name").select(
        "_name", "votes", explode_outer("words").alias("word")
    )
    return exploded.join(common_weights, "word", "left").select(
        "_name", inline(coalesce("votes", "common_votes"))
    )


def _count_rows_and_bytes(rows: DataFrame, column: str) -> tuple[int, int]:
    return tuple(
        rows.agg(count("*"), coalesce(F.sum(octet_length(column)), lit(0))).first()
    )


def _compute_word_weights(names: DataFrame) -> DataFrame:
    """Return each ``word`` with its frequency (``uses``) and per-category log-likelihood weights (``votes``).

    Weights are scaled by 1e6 and stored as integers, so their sums do not depend on aggregation order.
    """
    occurrences = names.dropna(subset="category").select(
        "category", "count", explode("words").alias("word")
    )
    word_counts = materialized(
        occurrences.groupBy("word", "category").agg(F.sum("count").alias("nb"))
    )
    category_counts = word_counts.filter("word = ''")
    priors = category_counts.select(
        "category",
        (col("nb") / category_counts.agg(F.sum("nb")).scalar()).alias("share"),
    )
    weight = expr(
        f"bigint(1e6 * if(word = '', ln(share), log1p(nb / share / {_PRIOR_USES}))) AS weight"
    )
    category_weights = collect_list(struct("category", weight)).alias("votes")
    return (
        lookup_join(word_counts, priors, ["category"])
        .groupBy("word")
        .agg(F.sum("nb").alias("uses"), category_weights)
    )


def category_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the held-out accuracy of the model and of a majority-class baseline."""
    per_category = (
        predictions.dropna(subset="libcategagretab")
        .groupBy("libcategagretab")
        .agg(
            expr("count_if(NOT held_out) AS training"),
            expr("count_if(held_out) AS tested"),
            expr("count_if(held_out AND predicted = libcategagretab) AS correct"),
        )
    )
    return per_category.selectExpr(
        "coalesce(sum(training), 0) AS nb_training",
        "coalesce(sum(tested), 0) AS nb_held_out",
        "try_divide(sum(correct), sum(tested)) AS accuracy",
        "try_divide(max_by(tested, struct(training, libcategagretab)), sum(tested)) AS baseline_accuracy",
    )


def with_predicted_capacity(equipment: DataFrame) -> DataFrame:
    """Predict a service's ``capacity``, parsed from ``capinstot``, as the product of one factor per label.

    The factors are fitted on log capacity, which limits the influence of outliers and targets the median.
    Rows are first aggregated by label combination; backfitting then fits one label at a time to the
    residuals of the others. Unseen labels have no effect.
    """
    rows = equipment.withColumns(
        {"capacity": number("capinstot"), "held_out": is_held_out()}
    )
    # Wrap each label in a struct to make the join null-safe.
    join_keys = {f"{label}_key": struct(label) for label in SERVICE_LABELS}
    training_stats = checkpoint_to_shared_dir(
        rows.filter("NOT held_out AND capacity >= 0")
        .groupBy(*SERVICE_LABELS)
        .agg(count("*").alias("nb"), F.sum(log1p("capacity")).alias("total"))
    ).withColumns(join_keys)
    intercept = training_stats.agg(try_divide(F.sum("total"), F.sum("nb"))).first()[0]
    if intercept is None:
        return rows.withColumn("predicted", lit(None).cast("double"))

    effects: dict[str, DataFrame] = {}
    for key in list(join_keys) * _BACKFITTING_SWEEPS:
        effects.pop(key, None)
        effect = expr(f"sum(total - nb * fitted) / (sum(nb) + {_PRIOR_ROWS})").alias(
            f"{key}_effect"
        )
        effects[key] = materialized(
            _add_fitted_values(training_stats, intercept, effects)
            .groupBy(key)
            .agg(effect)
        )

    log_capacity = least(greatest("fitted", lit(0.0)), lit(_LARGEST_LOGARITHM))
    fitted = _add_fitted_values(rows.withColumns(join_keys), intercept, effects)
    return fitted.select(*rows.columns, expm1(log_capacity).alias("predicted"))


def _add_fitted_values(
    rows: DataFrame, intercept: float, effects: dict[str, DataFrame]
) -> DataFrame:
    fitted = lit(intercept)
    for key, effect_df in effects.items():
        rows = lookup_join(rows, effect_df, [key], "left")
        fitted += coalesce(f"{key}_effect", lit(0.0))
    return rows.withColumn("fitted", fitted)


def capacity_error(predictions: DataFrame) -> DataFrame:
    """Return one row with the held-out mean absolute error of the model and of a training-median baseline."""
    labeled = predictions.filter("capacity >= 0")
    median = (
        labeled.filter("NOT held_out").agg(percentile_approx("capacity", 0.5)).scalar()
    )
    return (
        labeled.filter("held_out")
        .withColumn("median", median)
        .selectExpr(
            "count(*) AS nb_held_out",
            "avg(abs(capacity - predicted)) AS mean_absolute_error",
            "avg(abs(capacity - median)) AS baseline_error",
        )
    )
