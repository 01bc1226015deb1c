"""Facility lookups by id, and per-facility records with nested equipment and activities.

Ids are passed as a DataFrame with a ``nofinesset`` column, padded or not; ``create_id_df`` builds one from
a few literal ids.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    flatten,
    sort_array,
    struct,
    transform,
)

from careatlas.operators.cleaning import with_padded_id
from careatlas.operators.listings import (
    ACTIVITY_LISTING_COLUMNS,
    FACILITY_SUMMARY_COLUMNS,
    select_equipment_columns,
)
from careatlas.operators.relational import get_first_per_key
from careatlas.operators.skew import salted_join
from careatlas.registry import Registry
from careatlas.schemas import (
    ACTIVITY_TABLE,
    EQUIPMENT_TABLE,
    FACILITY_ID,
    Table,
    text_schema,
)
from careatlas.sources.tables import create_literal_table

FACILITY_PROFILE_COLUMNS = (
    "nofinesset",
    "rs",
    "rslongue",
    "departement",
    "numvoie",
    "typvoie",
    "voie",
    "libdepartement",
    "libcategetab",
    "groupe",
    "longitude",
    "latitude",
    "nom_commune",
    "population",
)
EQUIPMENT_ENTRY_FIELDS = ("libde", "libta", "libclient", "groupe_equipement")
ACTIVITY_ENTRY_FIELDS = ("libactivite", "libmodalite")


def create_id_df(spark: SparkSession, *ids: str) -> DataFrame:
    """Create a small DataFrame of facility ids to pass to the lookup functions."""
    return create_literal_table(
        spark, [(value,) for value in ids], text_schema([FACILITY_ID])
    )


def lookup_facilities(registry: Registry, requests: DataFrame) -> DataFrame:
    """Inner join requests to facility records, using the first record in sort order for duplicate ids."""
    records = get_first_per_key(
        registry.restricted_to(requests).facilities.select(*FACILITY_SUMMARY_COLUMNS),
        FACILITY_ID,
    )
    request_columns = [name for name in requests.columns if name != FACILITY_ID]
    return salted_join(with_padded_id(requests), records, FACILITY_ID).select(
        *request_columns, *FACILITY_SUMMARY_COLUMNS
    )


def lookup_equipment(registry: Registry, ids: DataFrame) -> DataFrame:
    """Return all equipment rows for the given facilities. Repeated ids do not duplicate rows."""
    return select_equipment_columns(registry.restricted_to(ids).equipment)


def lookup_activities(registry: Registry, ids: DataFrame) -> DataFrame:
    """Return all activity rows for the given facilities. Repeated ids do not duplicate rows."""
    return registry.restricted_to(ids).activities.select(*ACTIVITY_LISTING_COLUMNS)


def build_facility_profiles(registry: Registry) -> DataFrame:
    """Return one row per facility id with its distinct equipment and activities, each with a count ``nb``.

    Array length is bounded by the number of distinct labels, so even the largest facility fits in one row.
    """
    return _build_nested_records(registry, lambda entry_counts, _: entry_counts)


def get_facility_details(registry: Registry, ids: DataFrame) -> DataFrame:
    """Return one row per requested facility, with an array entry for each equipment and activity row.

    Entries are aggregated to counts before the shuffle and expanded only in the output row.
    """

    def expand_entries(entry_counts: Column, fields: Sequence[str]) -> Column:
        def repeat_entry(entry: Column) -> Column:
            return array_repeat(
                struct(*[entry[f].alias(f) for f in fields]), entry["nb"].cast("int")
            )

        return flatten(transform(entry_counts, repeat_entry))

    return _build_nested_records(registry.restricted_to(ids), expand_entries)


def _collect_entry_counts(
    registry: Registry, table: Table, fields: Sequence[str]
) -> DataFrame:
    entries = sort_array(collect_list(struct(*fields, "nb")))
    return (
        registry.entry_counts(table, fields)
        .groupBy(FACILITY_ID)
        .agg(entries.alias(table.name))
    )


def _build_nested_records(
    registry: Registry, format_entries: Callable[[Column, Sequence[str]], Column]
) -> DataFrame:
    facilities_with_id = registry.facilities.filter(col(FACILITY_ID).isNotNull())
    return (
        get_first_per_key(
            facilities_with_id.select(*FACILITY_PROFILE_COLUMNS), FACILITY_ID
        )
        .join(
            _collect_entry_counts(registry, EQUIPMENT_TABLE, EQUIPMENT_ENTRY_FIELDS),
            FACILITY_ID,
            "left",
        )
        .join(
            _collect_entry_counts(registry, ACTIVITY_TABLE, ACTIVITY_ENTRY_FIELDS),
            FACILITY_ID,
            "left",
        )
        .withColumns(
            {
                "equipements": coalesce(
                    format_entries(col("equipements"), EQUIPMENT_ENTRY_FIELDS), array()
                ),
                "activites": coalesce(
                    format_entries(col("activites"), ACTIVITY_ENTRY_FIELDS), array()
                ),
                "a_equipements": col("equipements").isNotNull(),
                "a_activites": col("activites").isNotNull(),
            }
        )
    )
