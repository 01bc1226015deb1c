"""Queries that export, publish or update tables, then report on the stored results."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from careatlas.operators import changes, statistics
from careatlas.plans import consolidate, export, publish, refresh, validate
from careatlas.queries import sql_fragments as sql
from careatlas.regions import OCCITANIE
from careatlas.registry import Curation
from careatlas.schemas import FACILITY_FIELDS, FACILITY_ID, FACILITY_TABLE
from careatlas.session import create_scratch_dir
from careatlas.sources.tables import read_input


def export_and_reload_facilities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the curated facilities to CSV and read them back with the table schema."""
    output_dir = output_dir or create_scratch_dir(spark, "export")
    export.export_tables(
        Curation.from_parquet(spark, data_dir), output_dir, [FACILITY_TABLE]
    )
    return export.load_export(spark, output_dir, FACILITY_TABLE)


_RELOADED_TEXT = sql.names(
    f"{sql.missing_to_null(field.name)} AS {field.name}"
    for field in FACILITY_TABLE.schema
    if field.dataType.typeName() == "string"
)

EXPORT_AND_RELOAD_FACILITIES_SQL = (
    f"{sql.CURATED_CTES} SELECT * REPLACE ({_RELOADED_TEXT}) FROM facilities"
)


def check_table_expectations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the four tables, then check that each exists with the expected columns and a plausible row count."""
    output_dir = output_dir or create_scratch_dir(spark, "publication")
    publish.publish_registry(Curation.from_parquet(spark, data_dir), output_dir)
    return validate.check_table_expectations(spark, output_dir)


CHECK_TABLE_EXPECTATIONS_SQL = f"""{sql.CURATED_CTES}
    SELECT table_name, true AS present, nb_rows, []::VARCHAR[] AS missing_columns, passed
    FROM (
        SELECT 'etablissements' AS table_name, count(*) AS nb_rows, count(*) > 0 AS passed FROM facilities
        UNION ALL SELECT 'equipements', count(*), true FROM equipment
        UNION ALL SELECT 'activites', count(*), true FROM activities
        UNION ALL SELECT 'departements', count(*), count(*) = 13 FROM departments)"""


def consolidate_registry(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the registry deduplicated by facility id and return each facility with its child record counts."""
    output_dir = output_dir or create_scratch_dir(spark, "consolidation")
    registry = consolidate.consolidate_registry(
        Curation.from_parquet(spark, data_dir), output_dir
    )
    return registry.facilities.join(
        statistics.facility_child_counts(registry), FACILITY_ID
    )


def _order_desc_sql(expressions: Iterable[str]) -> str:
    return sql.names(f"{expression} DESC NULLS LAST" for expression in expressions)


_EDITED = r"if(regexp_full_match(datemaj, '\d{4}-\d\d-\d\d') AND datemaj >= '0001', TRY_CAST(datemaj AS DATE), NULL)"

_LATEST_FACILITIES = f"""(
    SELECT * FROM raw_facilities WHERE nofinesset IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY {sql.PADDED_ID} ORDER BY {_order_desc_sql([_EDITED, *FACILITY_FIELDS[1:]])}) = 1)"""

_COMMUNE_PRECEDENCE = _order_desc_sql(
    [
        sql.parse_integer("population"),
        "nom_standard",
        sql.parse_number("latitude_centre"),
        sql.parse_number("longitude_centre"),
    ]
)

_UNIQUE_COMMUNES = f"""(
    SELECT * FROM raw_communes
    QUALIFY row_number() OVER (PARTITION BY {sql.zero_pad("code_insee", 5)} ORDER BY {_COMMUNE_PRECEDENCE}) = 1)"""

CONSOLIDATE_REGISTRY_SQL = f"""{sql.build_curated_ctes(facilities=_LATEST_FACILITIES, communes=_UNIQUE_COMMUNES)}
    SELECT f.*,
        (SELECT count(*) FROM equipment e WHERE e.nofinesset = f.nofinesset) AS n_equip,
        (SELECT count(*) FROM activities a WHERE a.nofinesset = f.nofinesset) AS n_activ,
        (SELECT sum(capinstot) FROM equipment e WHERE e.nofinesset = f.nofinesset) AS capacity
    FROM facilities f"""


def publish_all_regions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the curated tables for all regions in one run and return the totals per region."""
    output_dir = output_dir or create_scratch_dir(spark, "regions")
    publish.publish_all_regions(Curation.from_parquet(spark, data_dir), output_dir)
    return publish.summarize_regions(spark, output_dir)


_DEPARTMENT_REGIONS = f"""(
    SELECT departement, first(reg_code ORDER BY votes DESC, reg_code) AS reg_code
    FROM (
        SELECT {sql.normalize_department("dep_code")} AS departement, reg_code, count(*) AS votes
        FROM raw_communes WHERE dep_code IS NOT NULL AND reg_code IS NOT NULL GROUP BY 1, 2)
    GROUP BY departement)"""

PUBLISH_ALL_REGIONS_SQL = f"""{sql.build_curated_ctes(f"SELECT departement FROM {_DEPARTMENT_REGIONS}")}
    SELECT reg_code, count(DISTINCT departement) AS nb_departements,
        count(*) FILTER (kind = 'facility') AS nb_etablissements,
        count(*) FILTER (kind = 'equipment') AS nb_equipements,
        count(*) FILTER (kind = 'activity') AS nb_activites, sum(capinstot) AS capacite_totale
    FROM (
        SELECT 'equipment' AS kind, departement, capinstot FROM equipment
        UNION ALL SELECT 'facility', departement, NULL FROM facilities
        UNION ALL SELECT 'activity', departement, NULL FROM activities
    ) JOIN {_DEPARTMENT_REGIONS} USING (departement)
    GROUP BY reg_code"""


def refresh_registry(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the registry, republish it with ``facility_updates`` applied, and compare row counts."""
    output_dir = output_dir or create_scratch_dir(spark, "refresh")
    curation = Curation.from_parquet(spark, data_dir)
    before = publish.publish_registry(curation, output_dir)
    after = refresh.refresh_registry(
        curation, read_input(spark, data_dir, "facility_updates"), output_dir
    )
    return refresh.compare_publications(before, after)


def _table_sizes_sql(curated_ctes: str) -> str:
    return f"""({curated_ctes}
        SELECT 'etablissements' AS table_name, departement, count(*) AS nb FROM facilities GROUP BY 2
        UNION ALL SELECT 'equipements', departement, count(*) FROM equipment GROUP BY 2
        UNION ALL SELECT 'activites', departement, count(*) FROM activities GROUP BY 2)"""


_CURATED_AFTER_UPDATES = sql.build_curated_ctes(facilities=sql.MERGED_EXTRACT)

REFRESH_REGISTRY_SQL = f"""
    SELECT table_name, departement, coalesce(earlier.nb, 0) AS rows_before, coalesce(later.nb, 0) AS rows_after
    FROM {_table_sizes_sql(sql.CURATED_CTES)} earlier
    FULL JOIN {_table_sizes_sql(_CURATED_AFTER_UPDATES)} later USING (table_name, departement)"""


def upsert_departments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the department table, then upsert ``department_updates`` into it."""
    output_dir = output_dir or create_scratch_dir(spark, "departments")
    refresh.store_departments(
        Curation.from_parquet(spark, data_dir).departments, output_dir
    )
    return refresh.upsert_departments(
        read_input(spark, data_dir, "department_updates"), output_dir
    )


UPSERT_DEPARTMENTS_SQL = f"""{sql.CURATED_CTES}, winners AS (
        SELECT code_dept, nom_dept, population, {sql.quoted(OCCITANIE.name)} AS region FROM department_updates
        WHERE code_dept IS NOT NULL AND nom_dept IS NOT NULL
        QUALIFY revision_id = max(revision_id) OVER (PARTITION BY code_dept)
    )
    SELECT * FROM departments ANTI JOIN winners USING (code_dept) UNION ALL SELECT * FROM winners"""


def merge_facility_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the facility extract, then merge in the inserts, updates and deletes from ``facility_updates``."""
    output_dir = output_dir or create_scratch_dir(spark, "merge")
    refresh.store_facility_extract(
        read_input(spark, data_dir, "raw_facilities"), output_dir
    )
    return refresh.merge_facility_updates(
        read_input(spark, data_dir, "facility_updates"), output_dir
    )


MERGE_FACILITY_UPDATES_SQL = f"SELECT * FROM {sql.MERGED_EXTRACT}"


def facility_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history from ``facility_updates``, with a validity period for each facility version."""
    return changes.build_facility_history(
        read_input(spark, data_dir, "facility_updates")
    )


FACILITY_HISTORY_SQL = f"""
    SELECT {sql.names(FACILITY_FIELDS)}, update_id, closed IS TRUE AS closed, changed_at AS valid_from,
        lead(changed_at) OVER (PARTITION BY nofinesset ORDER BY changed_at) AS valid_to
    FROM (
        SELECT * FROM (SELECT * REPLACE ({sql.PADDED_ID} AS nofinesset) FROM facility_updates)
        WHERE nofinesset IS NOT NULL AND changed_at IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY nofinesset, changed_at ORDER BY update_id DESC) = 1)"""


def diff_facility_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the region's facilities that applying ``facility_updates`` would add, remove or change."""
    updates_df = read_input(spark, data_dir, "facility_updates")
    return changes.preview_update_changes(
        Curation.from_parquet(spark, data_dir), updates_df
    )


def _value_sets_sql(curated_ctes: str) -> str:
    aggregations = sql.names(
        f"list_sort(list(DISTINCT {name})) AS {name}"
        for name in changes.TRACKED_COLUMNS
    )
    return f"({curated_ctes} SELECT nofinesset, {aggregations} FROM facilities WHERE nofinesset IS NOT NULL GROUP BY 1)"


_CHANGED_SETS = sql.names(
    f"if(earlier.{name} IS DISTINCT FROM later.{name}, '{name}', NULL)"
    for name in changes.TRACKED_COLUMNS
)

DIFF_FACILITY_EXTRACTS_SQL = f"""
    SELECT nofinesset,
        CASE WHEN earlier.nofinesset IS NULL THEN 'added' WHEN later.nofinesset IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
        if(change = 'changed', list_filter([{_CHANGED_SETS}], lambda name: name IS NOT NULL), [])
            AS changed_columns
    FROM {_value_sets_sql(sql.CURATED_CTES)} earlier
    FULL JOIN {_value_sets_sql(_CURATED_AFTER_UPDATES)} later USING (nofinesset)
    WHERE change <> 'changed' OR len(changed_columns) > 0"""
