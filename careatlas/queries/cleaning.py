"""Individual cleaning steps applied to a full nationwide extract. Each returns one row per input row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from careatlas.functions.numbers import number
from careatlas.functions.text import folded
from careatlas.operators import cleaning
from careatlas.queries import sql_fragments as sql
from careatlas.rules import ACTIVITY_RULES, EQUIPMENT_RULES, FACILITY_RULES, RuleSet
from careatlas.schemas import FACILITIES, FACILITY_ID
from careatlas.sources.tables import read_input


def normalize_facility_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize facility ids, department codes and commune numbers, and derive the commune key.

    The raw department and commune codes are retained alongside the normalized values.
    """
    codes_df = read_input(spark, data_dir, "raw_facilities").selectExpr(
        FACILITY_ID,
        "departement AS raw_departement",
        "commune AS raw_commune",
        "departement",
        "commune",
    )
    return cleaning.with_commune_key(cleaning.with_padded_id(codes_df))


NORMALIZE_FACILITY_CODES_SQL = f"""
    SELECT {sql.PADDED_ID} AS nofinesset, f.departement AS raw_departement, f.commune AS raw_commune,
        {sql.normalize_department("f.departement")} AS departement, {sql.normalize_commune_number("f.commune")} AS commune,
        {sql.normalize_department("f.departement")} || {sql.normalize_commune_number("f.commune")} AS code_insee
    FROM raw_facilities f"""


def fold_facility_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize facility names to lowercase ASCII for matching and search."""
    return read_input(spark, data_dir, "raw_facilities").select(
        FACILITY_ID,
        folded("rs").alias("rs_folded"),
        folded("rslongue").alias("rslongue_folded"),
    )


FOLD_FACILITY_NAMES_SQL = f"""
    SELECT nofinesset, {sql.normalize_text("rs")} AS rs_folded, {sql.normalize_text("rslongue")} AS rslongue_folded
    FROM raw_facilities"""


def coerce_capacities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse capacity strings as numbers, flagging non-null values that fail to parse as ``rejected``."""
    equipment_df = read_input(spark, data_dir, "raw_equipment")
    parsed_df = equipment_df.select(
        FACILITY_ID, "capinstot", number("capinstot").alias("capacity")
    )
    return parsed_df.withColumn(
        "rejected", col("capinstot").isNotNull() & col("capacity").isNull()
    )


COERCE_CAPACITIES_SQL = f"""
    SELECT nofinesset, capinstot, {sql.parse_number("capinstot")} AS capacity,
        capinstot IS NOT NULL AND capacity IS NULL AS rejected
    FROM raw_equipment"""


def trim_blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim whitespace in the facility extract and convert blank strings to null."""
    return cleaning.with_blanks_as_nulls(read_input(spark, data_dir, "raw_facilities"))


TRIM_BLANK_TO_NULL_SQL = "SELECT {} FROM raw_facilities".format(
    sql.names(
        f"nullif({sql.strip_whitespace(name)}, '') AS {name}"
        for name in FACILITIES.columns
    )
)


def _classify_labels(rows: DataFrame, rules: RuleSet) -> DataFrame:
    common_label_groups = (
        cleaning.classify_common_labels(rows, rules) if rules.fold else None
    )
    return cleaning.with_group(rows, rules, common_label_groups).select(
        FACILITY_ID, rules.label_column, rules.group_column
    )


def classify_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each facility into a group based on its category label."""
    return _classify_labels(
        read_input(spark, data_dir, "raw_facilities"), FACILITY_RULES
    )


CLASSIFY_FACILITIES_SQL = f"""
    SELECT nofinesset, libcategetab, {sql.classify_label("libcategetab", FACILITY_RULES)} AS groupe
    FROM raw_facilities"""


def classify_equipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each social-care service into a group based on its label."""
    return _classify_labels(
        read_input(spark, data_dir, "raw_equipment"), EQUIPMENT_RULES
    )


CLASSIFY_EQUIPMENT_SQL = f"""
    SELECT nofinesset, libde, {sql.classify_label("libde", EQUIPMENT_RULES)} AS groupe_equipement
    FROM raw_equipment"""


def classify_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each care activity into a group based on its label."""
    return _classify_labels(
        read_input(spark, data_dir, "raw_activities"), ACTIVITY_RULES
    )


CLASSIFY_ACTIVITIES_SQL = f"""
    SELECT nofinesset, libactivite, {sql.classify_label("libactivite", ACTIVITY_RULES)} AS groupe_activites
    FROM raw_activities"""


def reproject_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproject facility coordinates from Lambert-93 to longitude and latitude, without a bounds check."""
    reprojected_df = cleaning.with_degrees(
        read_input(spark, data_dir, "raw_facilities")
    )
    return reprojected_df.select(
        FACILITY_ID, "coordxet", "coordyet", "longitude", "latitude"
    )


REPROJECT_COORDINATES_SQL = f"""
    SELECT nofinesset, coordxet, coordyet, longitude, latitude FROM {sql.with_lon_lat("raw_facilities")}"""


def reproject_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return map coordinates rounded to six decimals, or null for points outside the mainland bounds."""
    return cleaning.with_map_coordinates(reproject_coordinates(spark, data_dir))


REPROJECT_BOUNDED_SQL = f"""
    SELECT * REPLACE (
        CASE WHEN {sql.IN_MAINLAND} THEN round(longitude, 6) END AS longitude,
        CASE WHEN {sql.IN_MAINLAND} THEN round(latitude, 6) END AS latitude)
    FROM ({REPROJECT_COORDINATES_SQL})"""
