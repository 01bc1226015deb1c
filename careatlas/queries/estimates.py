"""Approximate aggregations and ML models. Results are not exact, so the tests check error bounds instead."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from careatlas.operators import prediction, sketches, typology
from careatlas.plans.reports import save_report
from careatlas.registry import open_registry
from careatlas.schemas import FACILITY_ID
from careatlas.session import create_scratch_dir
from careatlas.sources.storage import save_table
from careatlas.sources.tables import read_input

log = logging.getLogger(__name__)


def approx_equipment_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct facility and legal entity counts per equipment group, by department and overall."""
    return sketches.estimate_equipment_providers(open_registry(spark, data_dir))


def approx_capacity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of service capacity per department and equipment group."""
    return sketches.estimate_capacity_quantiles(open_registry(spark, data_dir))


def _save_and_evaluate_predictions(
    predictions_df: DataFrame,
    score: Callable[[DataFrame], DataFrame],
    output_dir: str | None,
    name: str,
) -> DataFrame:
    output_dir = output_dir or create_scratch_dir(predictions_df.sparkSession, name)
    saved_df = save_table(predictions_df, f"{output_dir}/{name}")
    metrics_df = save_report(score(saved_df), output_dir, name)
    log.info("%s on held-out rows: %s", name, metrics_df.first().asDict())
    return saved_df


def predict_facility_category(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each facility's broad category from its names and write the holdout accuracy to a report."""
    facilities_df = read_input(spark, data_dir, "raw_facilities")
    predictions_df = prediction.with_predicted_category(
        facilities_df.select(FACILITY_ID, "rs", "rslongue", "libcategagretab")
    )
    return _save_and_evaluate_predictions(
        predictions_df, prediction.category_accuracy, output_dir, "predicted_categories"
    )


def impute_capacities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each service's capacity from its labels and write the holdout error to a report."""
    equipment_df = read_input(spark, data_dir, "raw_equipment")
    predictions_df = prediction.with_predicted_capacity(
        equipment_df.select(FACILITY_ID, *prediction.SERVICE_LABELS, "capinstot")
    ).drop("capinstot")
    return _save_and_evaluate_predictions(
        predictions_df, prediction.capacity_error, output_dir, "predicted_capacities"
    )


def cluster_commune_profiles(
    spark: SparkSession, data_dir: str, nb_types: int = 6
) -> DataFrame:
    """Cluster the region's communes by their distribution of facility groups."""
    return typology.cluster_communes(open_registry(spark, data_dir), nb_types)
