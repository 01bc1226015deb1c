"""Approximate aggregations with mergeable sketches. Each task shuffles one sketch per group instead of raw rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
)

from careatlas.functions.codes import pad_id
from careatlas.registry import Registry
from careatlas.schemas import FACILITY_ID

WHOLE_REGION = "ALL"

# 2**14 registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_equipment_providers(registry: Registry) -> DataFrame:
    """Estimate distinct facilities and legal entities for each equipment group, per department and region-wide.

    Regional totals merge the department HyperLogLog sketches, so an id found in two departments counts once.
    """
    sketches = registry.equipment.groupBy("departement", "groupe_equipement").agg(
        count("*").alias("nb"),
        hll_sketch_agg(FACILITY_ID, _HLL_LG_CONFIG_K).alias("facilities"),
        hll_sketch_agg(pad_id("nofinessej_y"), _HLL_LG_CONFIG_K).alias("entities"),
    )
    return (
        sketches.withColumn(
            "departement", explode(array("departement", lit(WHOLE_REGION)))
        )
        .groupBy("departement", "groupe_equipement")
        .agg(
            F.sum("nb").alias("nb_equipements"),
            hll_sketch_estimate(hll_union_agg("facilities")).alias("approx_facilities"),
            hll_sketch_estimate(hll_union_agg("entities")).alias("approx_entities"),
        )
    )


def estimate_capacity_quantiles(registry: Registry) -> DataFrame:
    """Return the range and approximate quantiles of non-null capacities per department and equipment group."""
    quantiles = percentile_approx(
        "capinstot", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    distribution = registry.equipment.groupBy("departement", "groupe_equipement").agg(
        count("capinstot").alias("nb"),
        F.min("capinstot").alias("min_capacity"),
        *[quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)],
        F.max("capinstot").alias("max_capacity"),
    )
    return distribution.filter(col("nb") > 0)
