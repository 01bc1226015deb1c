"""Data quality reports. Failed checks are returned as report rows rather than raised as exceptions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    create_map,
    explode,
    expr,
    least,
    lit,
    map_from_arrays,
    map_from_entries,
    size,
    struct,
    when,
)

from careatlas.functions.codes import (
    COMMUNE_KEY_WIDTH,
    ID_WIDTH,
    department_code,
    pad_id,
)
from careatlas.functions.columns import collect_matching_names
from careatlas.functions.geo import (
    MAINLAND_LATITUDES,
    MAINLAND_LONGITUDES,
    has_coordinates,
)
from careatlas.operators import curation
from careatlas.operators.cleaning import with_commune_key, with_padded_id
from careatlas.operators.relational import union_with_label, union_all
from careatlas.operators.skew import broadcast_if_small, salted_join
from careatlas.regions import Region
from careatlas.registry import Curation
from careatlas.schemas import ACTIVITIES, EQUIPMENT, FACILITIES, FACILITY_ID
from careatlas.session import materialized
from careatlas.sources.tables import create_literal_table
from careatlas.sources.tables import create_literal_table

# Listing fields that downstream consumers of the registry expect to be non-null.
REQUIRED_LISTING_FIELDS = (
    "nofinesset",
    "rs",
    "departement",
    "commune",
    "code_insee",
    "libcategetab",
    "libcategagretab",
    "longitude",
    "latitude",
    "nom_commune",
    "population",
    "groupe",
)


def build_quality_report(df: DataFrame) -> DataFrame:
    """Count total rows, rows per department and nulls per column in one pass, as ``(section, item, nb)`` rows."""
    per_department = df.groupBy("departement").agg(
        count("*").alias("nb"), array(*map(count, df.columns)).alias("filled")
    )
    total_count = coalesce(F.sum("nb"), lit(0))
    null_counts = [
        expr(f"coalesce(sum(nb - filled[{index}]), 0)")
        for index in range(len(df.columns))
    ]
    department_entry = when(col("departement").isNotNull(), struct("departement", "nb"))
    sections = per_department.agg(
        create_map(lit("all"), total_count).alias("total"),
        map_from_entries(collect_list(department_entry)).alias("departement"),
        map_from_arrays(lit(df.columns), array(*null_counts)).alias("nulls"),
    )
    counts = sections.unpivot([], sections.columns, "section", "counts")
    return counts.select("section", explode("counts").alias("item", "nb"))


def flag_missing_required_fields(
    df: DataFrame, required_columns: Sequence[str] = REQUIRED_LISTING_FIELDS
) -> DataFrame:
    """Add a ``violations`` array listing the required columns that are null, and a ``valid`` flag."""
    violations = collect_matching_names(
        (col(name).isNull(), name) for name in required_columns
    )
    return df.withColumn("violations", violations).withColumn(
        "valid", size("violations") == 0
    )


def profile_columns(df: DataFrame, expected_columns: Sequence[str]) -> DataFrame:
    """Report each expected column's presence, data type, null count and, for strings, distinct count."""
    dtypes = dict(df.dtypes)

    def to_profile_value(name: str) -> Column:
        """Return string columns unchanged; reduce other columns to an empty string, or null if missing."""
        if dtypes.get(name) == "string":
            return col(name)
        return (
            when(col(name).isNotNull(), "")
            if name in dtypes
            else lit(None).cast("string")
        )

    unpivoted = df.select(
        *(to_profile_value(name).alias(name) for name in expected_columns)
    ).unpivot([], expected_columns, "column_name", "value")
    schema_rows = [(name, dtypes.get(name)) for name in expected_columns]
    schema_df = create_literal_table(
        df.sparkSession, schema_rows, "column_name string, column_type string"
    )
    totals = (
        union_all([unpivoted.groupBy("column_name", "value").count(), schema_df])
        .groupBy("column_name")
        .agg(
            F.max("column_type").alias("column_type"),
            expr("coalesce(sum(count), 0) AS nb_rows"),
            expr("coalesce(sum(count) FILTER (WHERE value IS NULL), 0) AS nb_nulls"),
            count("value").alias("nb_distinct"),
        )
    )
    return totals.selectExpr(
        "column_name",
        "column_type IS NOT NULL AS present",
        "nb_rows",
        "column_type",
        "if(column_type IS NOT NULL, nb_nulls, NULL) AS nb_nulls",
        "if(column_type = 'string', nb_distinct, NULL) AS nb_distinct",
    )


def find_primary_key_violations(df: DataFrame, key: str = FACILITY_ID) -> DataFrame:
    """Return duplicate and null keys. Violations are a duplicate key's rows after the first, and all null-key rows."""
    counts = df.groupBy(key).agg(count("*").alias("nb_rows"))
    violation_count = col("nb_rows") - col(key).isNotNull().cast("long")
    return counts.withColumn("nb_violations", violation_count).filter(
        col("nb_violations") > 0
    )


def find_record_conflicts(
    df: DataFrame, columns: Sequence[str], key: str = FACILITY_ID
) -> DataFrame:
    """Return the columns with conflicting values for each duplicate key, with their distinct value counts.

    ``only_gaps`` is true if the rows differ only by nulls, so they can be merged unambiguously.
    """
    keyed_df = materialized(df.dropna(subset=key).select(key, *columns))
    duplicates = salted_join(
        keyed_df,
        find_primary_key_violations(keyed_df, key).select(key),
        key,
        "left_semi",
    )
    unpivoted = duplicates.unpivot(
        key, [col(name).cast("string") for name in columns], "column_name", "value"
    )
    grouped_values = unpivoted.distinct().groupBy(key, "column_name")
    counts = grouped_values.agg(
        count("*").alias("nb_values"), (count("value") == 1).alias("only_gaps")
    )
    return counts.filter(col("nb_values") > 1)


def find_legal_entity_mismatches(equipment: DataFrame) -> DataFrame:
    """Return row counts and capacity for services whose legal entity differs from their facility's."""
    by_entity = equipment.groupBy(
        FACILITY_ID,
        pad_id("nofinessej_y").alias("facility_entity"),
        pad_id("nofinessej_x").alias("service_entity"),
    )
    totals = by_entity.agg(count("*").alias("nb"), F.sum("capinstot").alias("capacite"))
    return totals.filter("facility_entity <> service_entity")


def find_code_format_violations(facilities: DataFrame) -> DataFrame:
    """Count ids and commune keys of invalid length. Null ids are invalid; null commune keys are allowed."""
    codes = facilities.unpivot([], [FACILITY_ID, "code_insee"], "column_name", "value")
    length = F.length("value")
    is_invalid = when(
        col("column_name") == FACILITY_ID, ~length.eqNullSafe(ID_WIDTH)
    ).otherwise(length != COMMUNE_KEY_WIDTH)
    return (
        codes.filter(is_invalid)
        .groupBy("column_name", "value")
        .agg(count("*").alias("nb"))
    )


def compute_in_bounds_shares(
    facilities: DataFrame, min_share: float = 0.95
) -> DataFrame:
    """Return one row with the shares of geolocated facilities within the mainland latitude and longitude bounds."""
    is_geolocated = has_coordinates()
    bounds = {"latitude": MAINLAND_LATITUDES, "longitude": MAINLAND_LONGITUDES}
    shares = [
        avg(when(is_geolocated, col(axis).between(*limits).cast("double"))).alias(
            f"share_{axis}_ok"
        )
        for axis, limits in bounds.items()
    ]
    passed = coalesce(
        least("share_latitude_ok", "share_longitude_ok") > min_share, lit(True)
    )
    return facilities.agg(
        count_if(is_geolocated).alias("nb_geolocated"), *shares
    ).withColumn("passed", passed)


def find_foreign_key_violations(
    facilities: DataFrame, child_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the null and unknown facility ids in each child table, with their row counts."""
    child_ids = union_with_label(
        {
            name: with_padded_id(df.select(FACILITY_ID))
            for name, df in child_tables.items()
        },
        "source",
    )
    counts = child_ids.groupBy("source", FACILITY_ID).agg(count("*").alias("nb"))
    parent_ids = with_padded_id(facilities.select(FACILITY_ID)).distinct()
    reason = when(col(FACILITY_ID).isNull(), "null_id").otherwise("unknown_id")
    return counts.join(parent_ids, FACILITY_ID, "left_anti").select(
        "source", FACILITY_ID, reason.alias("reason"), "nb"
    )


def find_departments_outside_region(df: DataFrame, region: Region) -> DataFrame:
    """Return the normalized department codes outside ``region``, with their row counts."""
    raw_counts = df.groupBy("departement").count()
    normalized_counts = raw_counts.groupBy(
        department_code("departement").alias("departement")
    ).agg(F.sum("count").alias("nb"))
    return normalized_counts.filter(~col("departement").isin(region.codes))


def _count_duplicates(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(count("*").alias("copies"))


def reconcile_row_counts(registry: Curation) -> DataFrame:
    """Reconcile raw and curated row counts per source: duplicates, orphans, out-of-region and retained rows.

    Retained rows may fan out into several curated rows.
    """
    commune_counts = registry.communes.groupBy("code_insee").agg(
        count("*").alias("commune_rows")
    )
    is_in_region = col("departement").isin(registry.settings.region.codes)
    # The ``yields`` column is the join fan-out: curated rows per distinct input row, or null for an orphan.
    fanout = when(is_in_region, coalesce("commune_rows", lit(1))).otherwise(0)
    facility_counts = materialized(
        with_commune_key(
            _count_duplicates(
                curation.normalize_facility_records(registry.extract(FACILITIES))
            )
        )
        .join(broadcast_if_small(commune_counts), "code_insee", "left")
        .select(FACILITY_ID, "copies", lit(1).alias("records"), fanout.alias("yields"))
    )

    child_tables = {
        EQUIPMENT.name: curation.normalize_equipment_records(
            registry.extract(EQUIPMENT)
        ),
        ACTIVITIES.name: curation.normalize_activity_records(
            registry.extract(ACTIVITIES)
        ),
    }
    duplicate_counts = {
        name: _count_duplicates(df).select(FACILITY_ID, "copies")
        for name, df in child_tables.items()
    }
    child_counts = (
        with_padded_id(union_with_label(duplicate_counts, "source"))
        .groupBy("source", FACILITY_ID)
        .agg(F.sum("copies").alias("copies"), count("*").alias("records"))
        .join(
            facility_counts.groupBy(FACILITY_ID).agg(F.sum("yields").alias("yields")),
            FACILITY_ID,
            "left",
        )
    )

    zero_rows = [(name, 0, 0, 0) for name in (FACILITIES.name, *child_tables)]
    zero_counts = create_literal_table(
        registry.spark,
        zero_rows,
        "source string, copies long, records long, yields long",
    )
    all_counts = union_all(
        [
            zero_counts,
            facility_counts.withColumn("source", lit(FACILITIES.name)),
            child_counts,
        ]
    )
    return all_counts.groupBy("source").agg(
        expr("sum(copies) AS nb_raw"),
        expr("sum(copies - records) AS nb_repeats"),
        expr("sum(if(yields IS NULL, records, 0)) AS nb_orphans"),
        expr("sum(if(yields = 0, records, 0)) AS nb_outside"),
        expr("sum(if(yields > 0, records, 0)) AS nb_kept"),
        expr("sum(yields * records) AS nb_curated"),
    )
