"""Healthcare accessibility queries for the communes of the default region."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from careatlas.operators import access
from careatlas.queries import sql_fragments as sql
from careatlas.registry import Curation, open_registry
from careatlas.rules import FACILITY_RULES

_CENTRES = f"""(
    SELECT code_insee, latitude_commune, longitude_commune FROM communes
    WHERE left(code_insee, 2) IN ({sql.REGION_CODES}) AND latitude_commune + longitude_commune IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY code_insee ORDER BY latitude_commune, longitude_commune) = 1)"""

_FROM_CENTRE = sql.distance_km(
    "latitude_commune", "longitude_commune", "latitude", "longitude"
)

_SITES_IN_REACH = f"""{_CENTRES} LEFT JOIN (
    SELECT nofinesset, latitude, longitude, sum(capinstot) AS places FROM equipment
    WHERE groupe_equipement = 'Personnes âgées' GROUP BY ALL) ON {_FROM_CENTRE} <= 10"""


def communes_without_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the communes and population with no local facility, per department and facility group."""
    registry = Curation.from_parquet(spark, data_dir)
    return access.count_communes_without_service(registry, registry.communes)


COMMUNES_WITHOUT_SERVICE_SQL = f"""{sql.CURATED_CTES}
    SELECT left(code_insee, 2) AS departement, groupe, count(*) AS nb_communes,
        count(*) FILTER (lacking) AS nb_communes_without,
        coalesce(sum(people) FILTER (lacking), 0)::BIGINT AS population_without
    FROM (
        SELECT *, NOT EXISTS (FROM facilities WHERE code_insee = c.code_insee AND groupe = g.groupe) AS lacking
        FROM (SELECT code_insee, max(population) AS people FROM communes GROUP BY 1) c,
            unnest([{sql.values(FACILITY_RULES.groups)}]) AS g (groupe)
        WHERE left(code_insee, 2) IN ({sql.REGION_CODES}))
    GROUP BY 1, 2"""


def nearest_emergency_care(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest facility authorised for emergency medicine for each commune."""
    registry = Curation.from_parquet(spark, data_dir)
    return access.find_nearest_care(registry, registry.communes, "Médecine d'urgence")


NEAREST_EMERGENCY_CARE_SQL = f"""{sql.CURATED_CTES}
    SELECT code_insee, best.nofinesset, best.distance_km
    FROM (
        SELECT code_insee, min(struct_pack(distance_km := {_FROM_CENTRE}, nofinesset)) AS best
        FROM {_CENTRES} LEFT JOIN (
            SELECT DISTINCT nofinesset, latitude, longitude FROM activities
            WHERE groupe_activites = 'Médecine d''urgence' AND {sql.IN_MAINLAND}) ON true
        GROUP BY code_insee)"""


def capacity_within_reach(
    spark: SparkSession,
    data_dir: str,
    groupe: str = "Personnes âgées",
    radius_km: float = 10.0,
) -> DataFrame:
    """Return an equipment group's facility count and total capacity within ``radius_km`` of each commune centre."""
    registry = Curation.from_parquet(spark, data_dir)
    return access.compute_capacity_within_radius(
        registry, registry.communes, groupe, radius_km
    )


CAPACITY_WITHIN_REACH_SQL = f"""{sql.CURATED_CTES}
    SELECT code_insee, count(DISTINCT nofinesset) AS nb_etablissements, coalesce(sum(places), 0) AS capacite
    FROM {_SITES_IN_REACH} GROUP BY code_insee"""


def capacity_accessibility(
    spark: SparkSession,
    data_dir: str,
    groupe: str = "Personnes âgées",
    radius_km: float = 10.0,
) -> DataFrame:
    """Compute each commune's accessible capacity per 100,000 inhabitants (two-step floating catchment area)."""
    registry = Curation.from_parquet(spark, data_dir)
    return access.compute_capacity_accessibility(
        registry, registry.communes, groupe, radius_km
    )


CAPACITY_ACCESSIBILITY_SQL = f"""{sql.CURATED_CTES}, shares AS (
        SELECT code_insee,
            places * 100000 / nullif(sum(people) OVER (PARTITION BY nofinesset, latitude, longitude), 0) AS share
        FROM {_SITES_IN_REACH}
        JOIN (SELECT code_insee, max(population) AS people FROM communes GROUP BY 1) USING (code_insee)
    )
    SELECT code_insee, coalesce(sum(share), 0) AS places_pour_100000 FROM shares GROUP BY code_insee"""


def misplaced_facilities(
    spark: SparkSession, data_dir: str, max_distance_km: float = 20.0
) -> DataFrame:
    """Find facilities whose coordinates are more than ``max_distance_km`` from the centre of their commune."""
    return access.find_misplaced_facilities(
        open_registry(spark, data_dir), max_distance_km
    )


MISPLACED_FACILITIES_SQL = f"""{sql.CURATED_CTES}
    SELECT nofinesset, code_insee, longitude, latitude, {_FROM_CENTRE} AS distance_km,
        NOT {sql.IN_MAINLAND} AS out_of_bounds
    FROM facilities WHERE distance_km > 20"""
