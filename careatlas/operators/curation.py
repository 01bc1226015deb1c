"""Build the curated facility, equipment, activity and department tables from the raw extracts.

Each extract has its own deduplication rule, applied before most of the cleaning. This order matters because
it determines the counts and the capacity. Facility ids are not made unique, so a duplicate id fans out that
facility's equipment and activities in joins; ``operators.quality`` reports such ids.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from careatlas.functions.codes import (
    DEPARTMENT_WIDTH,
    department_code,
    padded,
    pad_commune_key,
    pad_id,
)
from careatlas.functions.numbers import number, whole_number
from careatlas.functions.text import stripped
from careatlas.operators.cleaning import (
    with_commune_key,
    with_degrees,
    with_group,
    with_numbers,
    with_padded_id,
)
from careatlas.operators.skew import (
    HotKeys,
    broadcast_if_small,
    detect_hot_keys,
    salted_join,
)
from careatlas.regions import Region
from careatlas.rules import ACTIVITY_RULES, EQUIPMENT_RULES, RuleSet
from careatlas.schemas import (
    ACTIVITIES,
    ACTIVITY_TABLE,
    COMMUNES,
    EQUIPMENT,
    EQUIPMENT_TABLE,
    FACILITIES,
    FACILITY_FIELDS,
    FACILITY_ID,
    FACILITY_TABLE,
    Table,
    require_columns,
    text_schema,
)
from careatlas.settings import DEFAULT_SETTINGS, Settings
from careatlas.sources.tables import create_literal_table

log = logging.getLogger(__name__)

# The deduplication key for care activities.
ACTIVITY_FIELDS = (
    "nofinesset",
    "rsej",
    "libactivite",
    "libmodalite",
    "libforme",
    "datefin",
)
_SERVICE_FIELDS = (
    "nofinesset",
    "nofinessej_x",
    "libde",
    "libta",
    "libclient",
    "capinstot",
)

# The codes of the 101 departments: 01 to 95 with 2A and 2B in place of 20, and five overseas.
DEPARTMENT_CODE_PATTERN = "0[1-9]|[13-8][0-9]|2[1-9AB]|9[0-5]|97[1-46]"


def normalize_facility_records(raw_facilities: DataFrame) -> DataFrame:
    """Normalize facility rows for deduplication: select the 18 facility columns and zero-pad the id."""
    return with_padded_id(FACILITIES.conform(raw_facilities).select(*FACILITY_FIELDS))


def normalize_equipment_records(raw_equipment: DataFrame) -> DataFrame:
    """Normalize equipment rows for deduplication: keep every column, with values unchanged."""
    return EQUIPMENT.conform(raw_equipment)


def normalize_activity_records(raw_activities: DataFrame) -> DataFrame:
    """Normalize activity rows for deduplication: select the six key columns and zero-pad the id."""
    return with_padded_id(ACTIVITIES.conform(raw_activities).select(*ACTIVITY_FIELDS))


def deduplicate_equipment(raw_equipment: DataFrame) -> DataFrame:
    """Deduplicate equipment rows, then zero-pad the id and parse the capacity as a double."""
    return with_numbers(
        with_padded_id(normalize_equipment_records(raw_equipment).distinct()),
        "capinstot",
    )


def deduplicate_activities(raw_activities: DataFrame) -> DataFrame:
    """Return one row per distinct care activity."""
    return normalize_activity_records(raw_activities).distinct()


def find_hot_facility_ids(df: DataFrame) -> HotKeys:
    """Find the zero-padded facility ids that account for a large share of the rows in an extract or table."""
    return detect_hot_keys(df, pad_id(FACILITY_ID))


def curate_communes(raw_communes: DataFrame) -> DataFrame:
    """Build the commune lookup table with key, name, population and centre. Duplicate and null keys are kept."""
    return COMMUNES.conform(raw_communes).select(
        pad_commune_key("code_insee").alias("code_insee"),
        col("nom_standard").alias("nom_commune"),
        whole_number("population").alias("population"),
        number("latitude_centre").alias("latitude_commune"),
        number("longitude_centre").alias("longitude_commune"),
    )


def curate_all_facilities(
    raw_facilities: DataFrame,
    communes: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build the nationwide facility table with cleaned codes, group, longitude, latitude and commune attributes."""
    return (
        normalize_facility_records(raw_facilities)
        .distinct()
        .transform(with_commune_key)
        .transform(with_numbers, "coordxet", "coordyet")
        .transform(with_degrees, settings.projection)
        .join(broadcast_if_small(communes), "code_insee", "left")
        .transform(with_group, settings.facility_rules)
        .select(*FACILITY_TABLE.columns)
    )


def filter_by_region(df: DataFrame, region: Region) -> DataFrame:
    """Keep the rows whose cleaned department code belongs to the region."""
    require_columns(df, ["departement"], "the table to filter by region")
    return df.filter(department_code("departement").isin(region.codes))


def curate_facilities(
    raw_facilities: DataFrame,
    communes: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build the facility table for one region. Rows from other regions are filtered out before any shuffle."""
    regional_df = filter_by_region(FACILITIES.conform(raw_facilities), settings.region)
    return curate_all_facilities(regional_df, communes, settings)


def _get_child_columns(table: Table, facilities: DataFrame) -> list[str]:
    """Return the table's columns plus any extra columns that the caller added to ``facilities``."""
    return [
        *table.columns,
        *(name for name in facilities.columns if name not in FACILITY_TABLE.columns),
    ]


def curate_equipment(
    raw_equipment: DataFrame,
    facilities: DataFrame,
    hot_ids: HotKeys,
    rules: RuleSet = EQUIPMENT_RULES,
    known_labels: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate and classify services, returning one row per service and matching curated ``facilities`` row.

    ``hot_ids`` and ``known_labels`` come from ``find_hot_facility_ids`` and ``classify_common_labels`` and only
    affect performance.
    """
    services = deduplicate_equipment(raw_equipment).withColumnRenamed(
        "nofinessej", "nofinessej_x"
    )
    # Keep a hash of the dropped columns: rows are salted by content, and a hot facility's services may differ only by date.
    dropped_columns = [name for name in services.columns if name not in _SERVICE_FIELDS]
    services = services.select(
        *_SERVICE_FIELDS, F.hash(*dropped_columns).alias("_other_columns")
    )
    parent_facilities = facilities.withColumnRenamed("nofinessej", "nofinessej_y")
    joined_df = salted_join(services, parent_facilities, FACILITY_ID, hot=hot_ids)
    return with_group(joined_df, rules, known_labels).select(
        _get_child_columns(EQUIPMENT_TABLE, facilities)
    )


def curate_activities(
    raw_activities: DataFrame,
    facilities: DataFrame,
    hot_ids: HotKeys,
    rules: RuleSet = ACTIVITY_RULES,
) -> DataFrame:
    """Deduplicate and classify activities, returning one row per activity and matching curated ``facilities`` row."""
    joined_df = salted_join(
        deduplicate_activities(raw_activities), facilities, FACILITY_ID, hot=hot_ids
    )
    return with_group(joined_df, rules).select(
        _get_child_columns(ACTIVITY_TABLE, facilities)
    )


def sum_population_by_department(raw_communes: DataFrame) -> DataFrame:
    """Sum the commune populations per ``code_dept``, returning 0 if they are all null.

    Codes are zero-padded but not truncated here, so that the overseas departments 971 to 976 remain distinct.
    """
    code = padded(stripped("dep_code"), DEPARTMENT_WIDTH).alias("code_dept")
    population = coalesce(F.sum(whole_number("population")), lit(0)).alias("population")
    return (
        COMMUNES.conform(raw_communes)
        .filter(col("dep_code").isNotNull())
        .groupBy(code)
        .agg(population)
    )


def is_department_code(column: str) -> Column:
    """Check whether the column exactly matches an official department code."""
    return col(column).rlike(rf"\A({DEPARTMENT_CODE_PATTERN})\z")


def build_departments(
    spark: SparkSession, raw_communes: DataFrame | None, region: Region
) -> DataFrame:
    """Build the region's department table. Population is null for departments missing from the commune extract."""
    departments = create_literal_table(
        spark, region.departments, text_schema(["code_dept", "nom_dept"])
    )
    if raw_communes is None:
        log.warning("there is no commune extract: department populations stay null")
        departments = departments.withColumn("population", lit(None).cast("long"))
    else:
        populations = sum_population_by_department(raw_communes).filter(
            col("code_dept").isin(region.codes)
        )
        departments = departments.join(populations, "code_dept", "left")
    return departments.withColumn("region", lit(region.name))


def map_departments_to_regions(raw_communes: DataFrame) -> DataFrame:
    """Map each department to the most frequent ``reg_code`` among its communes. Ties go to the smallest code."""
    require_columns(raw_communes, ["dep_code", "reg_code"], "the communes extract")
    code_pairs = raw_communes.select(
        department_code("dep_code").alias("departement"), "reg_code"
    ).dropna()
    most_frequent_code = F.min(
        struct((-col("count")).alias("fewer_votes"), "reg_code")
    )["reg_code"]
    return (
        code_pairs.groupBy("departement", "reg_code")
        .count()
        .groupBy("departement")
        .agg(most_frequent_code.alias("reg_code"))
    )
