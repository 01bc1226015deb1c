"""Queries that build the curated tables for the default region."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from careatlas.operators import curation
from careatlas.operators.listings import list_departments
from careatlas.plans.reports import save_report
from careatlas.queries import sql_fragments as sql
from careatlas.registry import Curation
from careatlas.session import create_scratch_dir
from careatlas.settings import DEFAULT_SETTINGS, Settings
from careatlas.sources.tables import read_input


def curate_communes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the nationwide lookup table of commune names, populations and centre coordinates."""
    return Curation.from_parquet(spark, data_dir).communes


CURATE_COMMUNES_SQL = f"{sql.CURATED_CTES} SELECT * FROM communes"


def curate_facilities(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the region's deduplicated facilities with normalized codes, group, coordinates and commune data."""
    return Curation.from_parquet(spark, data_dir, settings).facilities


CURATE_FACILITIES_SQL = f"{sql.CURATED_CTES} SELECT * FROM facilities"


def curate_equipment(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the region's social-care services, classified and enriched with facility columns."""
    return Curation.from_parquet(spark, data_dir, settings).equipment


CURATE_EQUIPMENT_SQL = f"{sql.CURATED_CTES} SELECT * FROM equipment"


def curate_activities(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the region's care activities, classified and enriched with facility columns."""
    return Curation.from_parquet(spark, data_dir, settings).activities


CURATE_ACTIVITIES_SQL = f"{sql.CURATED_CTES} SELECT * FROM activities"


def build_departments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the region's departments sorted by code, with populations aggregated from their communes."""
    return list_departments(Curation.from_parquet(spark, data_dir, settings))


BUILD_DEPARTMENTS_SQL = (
    f"{sql.CURATED_CTES} SELECT * FROM departments ORDER BY code_dept"
)


def population_by_department(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sum population by department nationwide, writing the totals for invalid department codes to a report."""
    populations_df = curation.sum_population_by_department(
        read_input(spark, data_dir, "raw_communes")
    )
    is_valid_code = curation.is_department_code("code_dept")
    save_report(
        populations_df.filter(~is_valid_code),
        output_dir or create_scratch_dir(spark, "codes"),
        "unknown_departments",
    )
    return populations_df.filter(is_valid_code)


POPULATION_BY_DEPARTMENT_SQL = f"""
    SELECT {sql.zero_pad(sql.strip_whitespace("dep_code"), 2)} AS code_dept,
        coalesce(sum({sql.parse_integer("population")}), 0)::BIGINT AS population
    FROM raw_communes GROUP BY 1
    HAVING code_dept IN [printf('%02d', n) FOR n IN range(1, 96) IF n <> 20]
        OR code_dept IN ('2A', '2B', '971', '972', '973', '974', '976')"""
