"""Statistics and ranking queries for the default region."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from careatlas.operators import statistics
from careatlas.operators.authorisations import summarize_authorisation_expiry
from careatlas.queries import sql_fragments as sql
from careatlas.registry import open_registry


def facility_child_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the equipment row count, care activity count and total capacity of each facility."""
    return statistics.facility_child_counts(open_registry(spark, data_dir))


FACILITY_CHILD_COUNTS_SQL = f"""{sql.CURATED_CTES}
    SELECT nofinesset,
        (SELECT count(*) FROM equipment WHERE nofinesset = f.nofinesset) AS n_equip,
        (SELECT count(*) FROM activities WHERE nofinesset = f.nofinesset) AS n_activ,
        (SELECT sum(capinstot) FROM equipment WHERE nofinesset = f.nofinesset) AS capacity
    FROM (SELECT DISTINCT nofinesset FROM facilities WHERE nofinesset IS NOT NULL) f"""


def region_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the region's summary counts and population."""
    return statistics.region_stats(open_registry(spark, data_dir))


REGION_STATS_SQL = f"""{sql.CURATED_CTES}
    SELECT count(*) AS total_etablissements, count(DISTINCT departement) AS nb_departements,
        (SELECT count(*) FROM equipment) AS total_equipements, (SELECT count(*) FROM activities) AS total_soins,
        (SELECT sum(population)::BIGINT FROM departments) AS population_region
    FROM facilities"""


def region_capacity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the region's totals, including installed capacity and the number of geolocated facilities."""
    return statistics.region_capacity_stats(open_registry(spark, data_dir))


REGION_CAPACITY_STATS_SQL = f"""{sql.CURATED_CTES}
    SELECT count(*) AS total_etablissements, (SELECT count(*) FROM equipment) AS total_equipements,
        (SELECT count(*) FROM activities) AS total_activites,
        (SELECT sum(capinstot) FROM equipment) AS capacite_totale,
        count(DISTINCT departement) AS nb_departements, count(latitude) AS nb_geolocalises
    FROM facilities"""

PRESENCE_COUNTS_SQL = """
    count(DISTINCT nofinesset) FILTER (nofinesset IN (SELECT nofinesset FROM equipment)) AS nb_avec_equipements,
    count(DISTINCT nofinesset) FILTER (nofinesset IN (SELECT nofinesset FROM activities)) AS nb_avec_soins"""

DEPARTMENT_POPULATION_SQL = (
    "(SELECT d.population FROM departments d WHERE code_dept = departement)"
)


def department_stats(
    spark: SparkSession, data_dir: str, departement: str | None = None
) -> DataFrame:
    """Return facility counts (total, with equipment, with care activities) and population per department."""
    return statistics.department_stats(open_registry(spark, data_dir), departement)


DEPARTMENT_STATS_SQL = f"""{sql.CURATED_CTES}
    SELECT departement, min(libdepartement) AS libdepartement, count(*) AS nb_etablissements,
        {PRESENCE_COUNTS_SQL}, {DEPARTMENT_POPULATION_SQL} AS population
    FROM facilities GROUP BY departement ORDER BY nb_etablissements DESC, departement"""


def department_capacity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return facility, equipment and care activity counts and installed capacity per department."""
    return statistics.department_capacity_stats(open_registry(spark, data_dir))


DEPARTMENT_CAPACITY_STATS_SQL = f"""{sql.CURATED_CTES}
    SELECT departement, min(libdepartement) AS libdepartement, count(DISTINCT nofinesset) AS nb_etablissements,
        (SELECT count(*) FROM equipment WHERE departement = f.departement) AS nb_equipements,
        (SELECT sum(capinstot) FROM equipment WHERE departement = f.departement) AS capacite_totale,
        (SELECT count(*) FROM activities WHERE departement = f.departement) AS nb_activites
    FROM facilities f GROUP BY departement ORDER BY nb_etablissements DESC, departement"""


def commune_stats(
    spark: SparkSession, data_dir: str, commune: str | None = None
) -> DataFrame:
    """Return facility counts (total, with equipment, with care activities) and population per commune."""
    return statistics.commune_stats(open_registry(spark, data_dir), commune)


COMMUNE_STATS_SQL = f"""{sql.CURATED_CTES}
    SELECT departement, nom_commune, min(libdepartement) AS libdepartement, count(*) AS nb_etablissements,
        {PRESENCE_COUNTS_SQL}, max(population) AS population
    FROM facilities GROUP BY departement, nom_commune
    ORDER BY nb_etablissements DESC, departement, nom_commune NULLS FIRST"""


def equipment_group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and installed capacity per equipment group."""
    return statistics.equipment_group_stats(open_registry(spark, data_dir))


EQUIPMENT_GROUP_STATS_SQL = f"""{sql.CURATED_CTES}
    SELECT groupe_equipement, count(*) AS nb, sum(capinstot) AS capacite
    FROM equipment GROUP BY 1 ORDER BY nb DESC, 1"""


def activity_group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count care activities per activity group."""
    return statistics.value_counts(
        open_registry(spark, data_dir).activities, "groupe_activites"
    )


ACTIVITY_GROUP_STATS_SQL = f"""{sql.CURATED_CTES}
    SELECT groupe_activites, count(*) AS nb FROM activities GROUP BY 1 ORDER BY nb DESC, 1"""


def top_activity_groups(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent care activity groups."""
    activities = open_registry(spark, data_dir).activities
    return statistics.get_most_frequent_values(
        activities, "groupe_activites", k, "nb_activites_de_soins"
    )


TOP_ACTIVITY_GROUPS_SQL = f"""{sql.CURATED_CTES}
    SELECT groupe_activites, count(*) AS nb_activites_de_soins
    FROM activities GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10"""


def top_activity_labels(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent care activity labels, without normalizing them."""
    return statistics.get_most_frequent_values(
        open_registry(spark, data_dir).activities, "libactivite", k
    )


TOP_ACTIVITY_LABELS_SQL = f"""{sql.CURATED_CTES}
    SELECT libactivite, count(*) AS nb
    FROM activities WHERE libactivite IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10"""


def facility_density(
    spark: SparkSession,
    data_dir: str,
    departement: str | None = None,
    groupe: str | None = None,
) -> DataFrame:
    """Return the number of facilities per 100,000 inhabitants, by department and facility group."""
    return statistics.facility_density(
        open_registry(spark, data_dir), departement, groupe
    )


FACILITY_DENSITY_SQL = f"""{sql.CURATED_CTES}
    SELECT departement, min(libdepartement) AS libdepartement, groupe, count(*) AS nb_etablissements,
        d.population,
        (count(*) * 20000000 + abs(d.population)) // nullif(2 * d.population, 0) / 100
            AS etablissements_pour_100000
    FROM facilities JOIN departments d ON code_dept = departement
    GROUP BY departement, groupe, d.population ORDER BY departement, nb_etablissements DESC, groupe"""


def capacity_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return installed capacity per 100,000 inhabitants, by department and equipment group."""
    return statistics.capacity_density(open_registry(spark, data_dir))


CAPACITY_DENSITY_SQL = f"""{sql.CURATED_CTES}, grid AS (
        SELECT code_dept AS departement, groupe_equipement, population,
            (SELECT coalesce(sum(capinstot), 0) FROM equipment
                WHERE departement = code_dept AND groupe_equipement = g.groupe_equipement) AS capacite
        FROM departments, (SELECT DISTINCT groupe_equipement FROM equipment) g
    )
    SELECT departement, groupe_equipement, capacite, population,
        capacite * 100000 / nullif(population, 0) AS places_pour_100000,
        capacite / nullif(sum(capacite) OVER (PARTITION BY groupe_equipement), 0) AS share_of_region
    FROM grid"""


def top_facilities_by_capacity(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the top ``k`` facilities by capacity for each department and equipment group."""
    return statistics.rank_facilities_by_capacity(open_registry(spark, data_dir), k)


TOP_FACILITIES_BY_CAPACITY_SQL = f"""{sql.CURATED_CTES}
    SELECT departement, groupe_equipement,
        row_number() OVER (
            PARTITION BY departement, groupe_equipement ORDER BY sum(capinstot) DESC, nofinesset
        )::INTEGER AS position,
        nofinesset, sum(capinstot) AS capacite
    FROM equipment WHERE capinstot IS NOT NULL
    GROUP BY departement, groupe_equipement, nofinesset QUALIFY position <= 10"""

_ALL_ROWS = """(
    SELECT *, 'facility' AS kind FROM facilities
    UNION ALL BY NAME SELECT *, nofinessej_y AS nofinessej, 'equipment' AS kind FROM equipment
    UNION ALL BY NAME SELECT *, 'activity' AS kind FROM activities)"""

_CHILD_COUNTS = """
    count(*) FILTER (kind = 'equipment') AS nb_equipements, count(*) FILTER (kind = 'activity') AS nb_activites"""


def territory_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up facility, equipment and care activity counts and capacity by facility group.

    Totals are computed at commune, department and region level.
    """
    return statistics.territory_rollup(open_registry(spark, data_dir))


TERRITORY_ROLLUP_SQL = f"""{sql.CURATED_CTES}
    SELECT level, if(level = 'region', NULL, departement) AS departement,
        if(level = 'commune', code_insee, NULL) AS code_insee, groupe,
        count(DISTINCT nofinesset) AS nb_etablissements, {_CHILD_COUNTS}, sum(capinstot) AS capacite_totale
    FROM {_ALL_ROWS}, (VALUES ('commune'), ('departement'), ('region')) AS levels (level) GROUP BY 1, 2, 3, 4"""


def legal_entity_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each legal entity's facilities in the region and its share of the installed capacity."""
    return statistics.legal_entity_portfolios(open_registry(spark, data_dir))


LEGAL_ENTITY_PORTFOLIOS_SQL = f"""{sql.CURATED_CTES}
    SELECT {sql.zero_pad("nofinessej", 9)} AS nofinessej, count(DISTINCT nofinesset) AS nb_etablissements,
        count(DISTINCT departement) AS nb_departements, list_sort(list(DISTINCT groupe)) AS groupes,
        {_CHILD_COUNTS}, sum(capinstot) AS capacite,
        sum(capinstot) / (SELECT nullif(sum(capinstot), 0) FROM equipment) AS capacity_share
    FROM {_ALL_ROWS} WHERE nofinessej IS NOT NULL GROUP BY 1"""


def expiring_authorisations(
    spark: SparkSession, data_dir: str, as_of: date = date(2026, 1, 1)
) -> DataFrame:
    """Count authorisations that have expired or expire within a year, per department and activity group."""
    return summarize_authorisation_expiry(open_registry(spark, data_dir), as_of)


EXPIRING_AUTHORISATIONS_SQL = f"""{sql.CURATED_CTES}
    SELECT departement, groupe_activites, count(*) FILTER (year(ends) < 2026) AS nb_expired,
        count(*) FILTER (year(ends) = 2026) AS nb_expiring, count(*) FILTER (year(ends) > 2026) AS nb_later,
        count(*) FILTER (ends IS NULL) AS nb_undated, min(ends) FILTER (year(ends) >= 2026) AS next_end
    FROM (
        SELECT *, CASE WHEN datefin SIMILAR TO '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}' AND datefin >= '0001'
            THEN TRY_CAST(datefin AS DATE) END AS ends
        FROM activities)
    GROUP BY 1, 2"""
