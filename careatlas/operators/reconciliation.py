"""Reproduce previously published figures for reconciliation with the current statistics.

The legacy figures joined each facility to both its equipment and its activities, so join fan-out counted a
facility with 3 equipment rows and 2 activities 6 times. This module computes the same numbers by multiplying
per-facility counts, without materializing the join, which can reach trillions of rows for a large facility.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr, struct

from careatlas.operators.listings import filter_equal
from careatlas.operators.statistics import (
    department_label,
    filter_by_department,
    with_population,
)
from careatlas.registry import Registry
from careatlas.schemas import FACILITY_ID


def _count_rows_per_id(
    registry: Registry, territory_column: str, *extra_aggregates: Column
) -> DataFrame:
    """Count facility rows (``copies``) per territory and id, with the id's child totals across all territories."""
    measures = ("n_equip", "capacity", "n_activ")
    per_territory = (
        registry.facility_totals()
        .groupBy(FACILITY_ID, territory_column)
        .agg(
            F.sum("n_rows").alias("copies"),
            *extra_aggregates,
            *[F.sum(name).alias(name) for name in measures],
        )
    )
    facility_window = Window.partitionBy(FACILITY_ID)
    return per_territory.withColumns(
        {name: F.sum(name).over(facility_window) for name in measures}
    )


def _join_fanout_aggregates() -> Sequence[Column]:
    return (
        expr("sum(copies * greatest(n_equip, 1) * greatest(n_activ, 1))").alias(
            "nb_etablissements"
        ),
        count_if(col("n_equip") > 0).alias("nb_avec_equipements"),
        count_if(col("n_activ") > 0).alias("nb_avec_soins"),
    )


def department_stats(registry: Registry, departement: str | None = None) -> DataFrame:
    """Compute legacy department counts, where a facility counts once per pair of equipment and activity rows."""
    facilities = filter_by_department(
        _count_rows_per_id(registry, "departement", department_label()),
        registry,
        departement,
    )
    counts = facilities.groupBy("departement").agg(
        department_label(), *_join_fanout_aggregates()
    )
    return with_population(counts, registry).orderBy(
        desc("nb_etablissements"), "departement"
    )


def department_capacity_stats(registry: Registry) -> DataFrame:
    """Compute legacy department capacities, where equipment counts once per activity and vice versa."""
    return (
        _count_rows_per_id(registry, "departement", department_label())
        .groupBy("departement")
        .agg(
            department_label(),
            count(FACILITY_ID).alias("nb_etablissements"),
            expr("sum(copies * n_equip * greatest(n_activ, 1))").alias(
                "nb_equipements"
            ),
            expr("sum(copies * capacity * greatest(n_activ, 1))").alias(
                "capacite_totale"
            ),
            expr("sum(copies * n_activ * greatest(n_equip, 1))").alias("nb_activites"),
        )
        .orderBy(desc("nb_etablissements"), "departement")
    )


def commune_stats(registry: Registry, commune: str | None = None) -> DataFrame:
    """Compute legacy inflated counts per commune, merging same-name communes and comparing populations as strings."""
    population_sort_key = struct(
        col("population").cast("string").alias("population"), "libdepartement"
    )
    facilities = _count_rows_per_id(
        registry, "nom_commune", F.max(population_sort_key).alias("greatest")
    )
    return (
        filter_equal(facilities, nom_commune=commune)
        .groupBy("nom_commune")
        .agg(
            F.max("greatest")["libdepartement"].alias("libdepartement"),
            *_join_fanout_aggregates(),
            F.max("greatest")["population"].alias("population"),
        )
        .orderBy(desc("nb_etablissements"), "nom_commune")
    )
