"""Data-quality reports on the extracts and the curated facilities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from careatlas.operators import quality
from careatlas.operators.listings import FACILITY_LISTING_COLUMNS
from careatlas.queries import sql_fragments as sql
from careatlas.regions import OCCITANIE, Region
from careatlas.registry import Curation, open_registry
from careatlas.schemas import (
    ACTIVITIES,
    EQUIPMENT,
    FACILITIES,
    FACILITY_FIELDS,
    FACILITY_TABLE,
)
from careatlas.sources.tables import read_input


def _load_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_registry(spark, data_dir).facilities


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total rows, rows per department and nulls per column in the curated facilities."""
    return quality.build_quality_report(_load_facilities(spark, data_dir))


QUALITY_REPORT_SQL = f"""{sql.CURATED_CTES}
    SELECT 'total' AS section, 'all' AS item, count(*) AS nb FROM facilities
    UNION ALL SELECT 'departement', departement, count(*) FROM facilities GROUP BY departement
""" + "\n".join(
    f"UNION ALL SELECT 'nulls', '{name}', count(*) FROM facilities WHERE {name} IS NULL"
    for name in FACILITY_TABLE.columns
)


def conform_facility_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the facility listing columns and flag the required fields missing from each row."""
    return quality.flag_missing_required_fields(
        _load_facilities(spark, data_dir).select(*FACILITY_LISTING_COLUMNS)
    )


_NULL_FIELDS = sql.names(
    f"if({name} IS NULL, '{name}', NULL)" for name in quality.REQUIRED_LISTING_FIELDS
)

CONFORM_FACILITY_LISTING_SQL = f"""{sql.CURATED_CTES}
    SELECT {sql.names(FACILITY_LISTING_COLUMNS)},
        list_filter([{_NULL_FIELDS}], lambda name: name IS NOT NULL) AS violations, len(violations) = 0 AS valid
    FROM facilities"""


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate values of ``nofinesset``, the facility table's intended primary key."""
    return quality.find_primary_key_violations(_load_facilities(spark, data_dir))


CHECK_PRIMARY_KEY_SQL = f"""{sql.CURATED_CTES}
    SELECT nofinesset, count(*) AS nb_rows, if(nofinesset IS NULL, count(*), count(*) - 1) AS nb_violations
    FROM facilities GROUP BY nofinesset HAVING nofinesset IS NULL OR count(*) > 1"""


def facility_record_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns with conflicting values for each duplicate facility id."""
    return quality.find_record_conflicts(
        _load_facilities(spark, data_dir), FACILITY_FIELDS[1:]
    )


FACILITY_RECORD_CONFLICTS_SQL = sql.CURATED_CTES + " UNION ALL ".join(
    f"""
    SELECT nofinesset, '{name}' AS column_name, count(DISTINCT [{name}]) AS nb_values,
        count(DISTINCT {name}) = 1 AS only_gaps
    FROM facilities WHERE nofinesset IS NOT NULL GROUP BY nofinesset HAVING nb_values > 1"""
    for name in FACILITY_FIELDS[1:]
)


def check_legal_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find services whose legal entity differs from their facility's, and sum the affected capacity."""
    return quality.find_legal_entity_mismatches(
        open_registry(spark, data_dir).equipment
    )


CHECK_LEGAL_ENTITIES_SQL = f"""{sql.CURATED_CTES}
    SELECT nofinesset, {sql.zero_pad("nofinessej_y", 9)} AS facility_entity,
        {sql.zero_pad("nofinessej_x", 9)} AS service_entity, count(*) AS nb, sum(capinstot) AS capacite
    FROM equipment WHERE facility_entity <> service_entity GROUP BY 1, 2, 3"""


def check_code_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facility ids and commune keys with an invalid length."""
    return quality.find_code_format_violations(_load_facilities(spark, data_dir))


CHECK_CODE_FORMATS_SQL = f"""{sql.CURATED_CTES}
    SELECT 'nofinesset' AS column_name, nofinesset AS value, count(*) AS nb
    FROM facilities WHERE nofinesset IS NULL OR length(nofinesset) <> 9 GROUP BY nofinesset
    UNION ALL
    SELECT 'code_insee', code_insee, count(*) FROM facilities WHERE length(code_insee) <> 5 GROUP BY code_insee"""


def check_coordinate_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether over 95% of the geolocated facilities lie within the mainland bounds."""
    return quality.compute_in_bounds_shares(_load_facilities(spark, data_dir))


CHECK_COORDINATE_BOUNDS_SQL = f"""{sql.CURATED_CTES}
    SELECT count(*) AS nb_geolocated, avg((latitude BETWEEN 41 AND 52)::INTEGER) AS share_latitude_ok,
        avg((longitude BETWEEN -5 AND 10)::INTEGER) AS share_longitude_ok,
        count(*) = 0 OR (share_latitude_ok > 0.95 AND share_longitude_ok > 0.95) AS passed
    FROM facilities WHERE latitude IS NOT NULL AND longitude IS NOT NULL"""


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find equipment and activity rows with a null or unknown facility id, which curation silently drops."""
    get_extract = Curation.from_parquet(spark, data_dir).extract
    child_dfs = {source.name: get_extract(source) for source in (EQUIPMENT, ACTIVITIES)}
    return quality.find_foreign_key_violations(get_extract(FACILITIES), child_dfs)


CHECK_FOREIGN_KEYS_SQL = f"""
    SELECT source, nofinesset, if(nofinesset IS NULL, 'null_id', 'unknown_id') AS reason, count(*) AS nb
    FROM (
        SELECT 'equipment' AS source, {sql.PADDED_ID} AS nofinesset FROM raw_equipment
        UNION ALL SELECT 'activities', {sql.PADDED_ID} FROM raw_activities
    ) ANTI JOIN {sql.STORED_EXTRACT} USING (nofinesset)
    GROUP BY source, nofinesset"""


def values_outside_domain(
    spark: SparkSession, data_dir: str, region: Region = OCCITANIE
) -> DataFrame:
    """Count the facility extract's rows for each department code outside the region."""
    return quality.find_departments_outside_region(
        read_input(spark, data_dir, "raw_facilities"), region
    )


VALUES_OUTSIDE_DOMAIN_SQL = f"""
    SELECT departement, count(*) AS nb
    FROM (SELECT {sql.normalize_department("departement")} AS departement FROM raw_facilities)
    WHERE departement NOT IN ({sql.REGION_CODES}) GROUP BY departement"""


def curation_row_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw and curated row counts per source: duplicate, orphaned, out-of-region and retained rows."""
    return quality.reconcile_row_counts(Curation.from_parquet(spark, data_dir))


def _row_reconciliation_sql(
    source: str, known_predicate: str, in_region_predicate: str
) -> str:
    return f"""
        SELECT '{source}' AS source, (SELECT count(*) FROM raw_{source}) AS nb_raw,
            (SELECT count(*) FROM raw_{source}) - count(*) AS nb_repeats,
            count(*) FILTER (NOT known) AS nb_orphans, count(*) FILTER (known AND NOT kept) AS nb_outside,
            count(*) FILTER (kept) AS nb_kept, (SELECT count(*) FROM {source}) AS nb_curated
        FROM (SELECT ({known_predicate}) IS TRUE AS known, ({in_region_predicate}) IS TRUE AS kept FROM distinct_{source})"""


_KNOWN_ID = "nofinesset IN (SELECT nofinesset FROM distinct_facilities)"
_REGIONAL_ID = "nofinesset IN (SELECT nofinesset FROM facilities)"
_REGIONAL_DEPARTMENT = (
    f"{sql.normalize_department('departement')} IN ({sql.REGION_CODES})"
)

CURATION_ROW_LEDGER_SQL = f"""{sql.CURATED_CTES}
    {_row_reconciliation_sql("facilities", "true", _REGIONAL_DEPARTMENT)}
    UNION ALL {_row_reconciliation_sql("equipment", _KNOWN_ID, _REGIONAL_ID)}
    UNION ALL {_row_reconciliation_sql("activities", _KNOWN_ID, _REGIONAL_ID)}"""
