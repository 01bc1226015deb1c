"""Queries that reproduce the inflated legacy statistics. Their SQL recreates the join fan-out that inflated them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from careatlas.operators import reconciliation
from careatlas.queries import sql_fragments as sql
from careatlas.queries.statistics import DEPARTMENT_POPULATION_SQL
from careatlas.registry import open_registry

_DOUBLE_JOIN = """facilities
    LEFT JOIN (SELECT nofinesset AS equipped, capinstot FROM equipment) ON equipped = nofinesset
    LEFT JOIN (SELECT nofinesset AS caring FROM activities) ON caring = nofinesset"""

_JOINED_COUNTS = """count(*) AS nb_etablissements,
    count(DISTINCT equipped) AS nb_avec_equipements, count(DISTINCT caring) AS nb_avec_soins"""


def department_stats_compat(
    spark: SparkSession, data_dir: str, departement: str | None = None
) -> DataFrame:
    """Reproduce the legacy department statistics, including their inflated facility count."""
    return reconciliation.department_stats(open_registry(spark, data_dir), departement)


DEPARTMENT_STATS_COMPAT_SQL = f"""{sql.CURATED_CTES}
    SELECT departement, min(libdepartement) AS libdepartement, {_JOINED_COUNTS},
        {DEPARTMENT_POPULATION_SQL} AS population
    FROM {_DOUBLE_JOIN} GROUP BY departement ORDER BY nb_etablissements DESC, departement"""


def department_capacity_stats_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the legacy department capacities, inflated by join fan-out between equipment and activities."""
    return reconciliation.department_capacity_stats(open_registry(spark, data_dir))


DEPARTMENT_CAPACITY_STATS_COMPAT_SQL = f"""{sql.CURATED_CTES}
    SELECT departement, min(libdepartement) AS libdepartement, count(DISTINCT nofinesset) AS nb_etablissements,
        count(equipped) AS nb_equipements, sum(capinstot) AS capacite_totale, count(caring) AS nb_activites
    FROM {_DOUBLE_JOIN} GROUP BY departement ORDER BY nb_etablissements DESC, departement"""


def commune_stats_compat(
    spark: SparkSession, data_dir: str, commune: str | None = None
) -> DataFrame:
    """Reproduce the legacy commune statistics, which merge communes with the same name and inflate counts."""
    return reconciliation.commune_stats(open_registry(spark, data_dir), commune)


COMMUNE_STATS_COMPAT_SQL = f"""{sql.CURATED_CTES}, counts AS (
        SELECT nom_commune, {_JOINED_COUNTS}, max(population::VARCHAR) AS population
        FROM {_DOUBLE_JOIN} GROUP BY nom_commune
    )
    SELECT nom_commune,
        (SELECT max(libdepartement) FROM facilities WHERE nom_commune IS NOT DISTINCT FROM c.nom_commune
            AND population::VARCHAR IS NOT DISTINCT FROM c.population) AS libdepartement,
        * EXCLUDE (nom_commune)
    FROM counts c ORDER BY nb_etablissements DESC, nom_commune NULLS FIRST"""
