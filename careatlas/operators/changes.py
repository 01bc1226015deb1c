"""Upsert updates into stored tables and diff snapshots of the facility table.

The facility state table records the ``update_id`` and ``changed_at`` of the update that produced each row, and
soft-deletes closed facilities. Applying updates is therefore idempotent and independent of order and batching:
a late-arriving update never overwrites a newer one or reopens a facility that was closed after it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    expr,
    getbit,
    lit,
    posexplode,
    struct,
    unix_micros,
    when,
)

from careatlas.functions.columns import case_when
from careatlas.operators.cleaning import with_padded_id
from careatlas.operators.curation import normalize_facility_records
from careatlas.operators.ordering import with_previous
from careatlas.operators.relational import get_latest_per_key, union_all
from careatlas.operators.skew import salted_join
from careatlas.regions import Region
from careatlas.registry import Curation
from careatlas.schemas import FACILITIES, FACILITY_FIELDS, FACILITY_ID

UPDATE_VERSION_COLUMNS = ("changed_at", "update_id")
FACILITY_UPDATE_REQUIRED_COLUMNS = (FACILITY_ID, "changed_at")
DEPARTMENT_UPDATE_REQUIRED_COLUMNS = ("code_dept", "nom_dept")

# Columns compared for change detection: those that matter to users of the registry.
TRACKED_COLUMNS = (
    "code_insee",
    "coordxet",
    "coordyet",
    "departement",
    "groupe",
    "libcategetab",
    "rs",
    "voie",
)

_BEFORE, _AFTER = 1, 2


def get_rejected_updates(
    updates: DataFrame, required_columns: Sequence[str]
) -> DataFrame:
    """Return the updates with a null in a required column, with ``reason`` naming the first such column."""
    reason = case_when(
        (col(name).isNull(), f"missing_{name}") for name in required_columns
    )
    return updates.withColumn("reason", reason).dropna(subset="reason")


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update by effective time for each facility, with its id zero-padded."""
    valid_df = updates.dropna(subset=FACILITY_UPDATE_REQUIRED_COLUMNS).select(
        *FACILITY_FIELDS, *UPDATE_VERSION_COLUMNS, "closed"
    )
    return get_latest_per_key(
        with_padded_id(valid_df).fillna({"closed": False}),
        FACILITY_ID,
        UPDATE_VERSION_COLUMNS,
    )


def build_initial_state(raw_facilities: DataFrame) -> DataFrame:
    """Build the initial facility state table from a raw extract, with no updates applied."""
    default_metadata = {
        "changed_at": lit(None).cast("timestamp"),
        "update_id": lit(None).cast("long"),
        "closed": lit(False),
    }
    return (
        normalize_facility_records(raw_facilities)
        .distinct()
        .withColumns(default_metadata)
    )


def merged_state(state: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into the state table, leaving exactly one row per updated id: its latest update."""
    is_from_extract = col("update_id").isNull()
    latest_df = get_latest_updates(union_all([state.filter(~is_from_extract), updates]))
    updated_ids = with_padded_id(
        updates.dropna(subset=FACILITY_UPDATE_REQUIRED_COLUMNS).select(FACILITY_ID)
    ).distinct()
    unchanged_df = salted_join(
        state.filter(is_from_extract), updated_ids, FACILITY_ID, "left_anti"
    )
    return unchanged_df.unionByName(latest_df)


def get_open_facilities(state: DataFrame) -> DataFrame:
    """Return the open facilities in the state table, with the extract columns and ``update_id``."""
    return state.filter(~col("closed")).select(*FACILITY_FIELDS, "update_id")


def build_facility_history(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history from updates, with ``valid_from`` inclusive and ``valid_to`` exclusive.

    The current version has a null ``valid_to``. Of a facility's updates with the same ``changed_at``, only the one
    with the highest ``update_id`` is kept.
    """
    valid_df = with_padded_id(
        updates.dropna(subset=FACILITY_UPDATE_REQUIRED_COLUMNS)
    ).fillna({"closed": False})
    versions_df = valid_df.select(
        struct(FACILITY_ID, "changed_at").alias("moment"), *valid_df.columns
    )
    deduplicated_df = get_latest_per_key(
        versions_df, "moment", ["update_id"]
    ).withColumn("age", -unix_micros("changed_at"))
    history_df = with_previous(
        deduplicated_df.drop("moment"), "valid_to", "changed_at", [FACILITY_ID], ["age"]
    )
    return history_df.select(
        *FACILITY_FIELDS,
        "update_id",
        "closed",
        col("changed_at").alias("valid_from"),
        "valid_to",
    )


def upserted_departments(
    departments: DataFrame, updates: DataFrame, region: Region
) -> DataFrame:
    """Upsert the latest revision of each department code, replacing any existing row in full."""
    valid_df = updates.dropna(subset=DEPARTMENT_UPDATE_REQUIRED_COLUMNS).withColumn(
        "region", lit(region.name)
    )
    # Existing rows have a null revision_id, which sorts before every revision.
    latest_df = get_latest_per_key(
        union_all([departments, valid_df]), "code_dept", ["revision_id"]
    )
    return latest_df.select(*departments.columns)


def diff_facilities(
    before: DataFrame, after: DataFrame, columns: Sequence[str] = TRACKED_COLUMNS
) -> DataFrame:
    """Return the ids that were added, removed or changed, with their ``changed_columns``.

    An id may have several rows, so a column counts as changed if its set of values differs. The sets are never
    collected: each value gets a bitmask of the snapshots it occurs in, and a value missing from either is a change.
    """
    dtypes = dict(before.dtypes)
    values = array(*[_cast_to_string(name, dtypes[name]) for name in columns])
    unpivoted_df = union_all(
        df.dropna(subset=FACILITY_ID).select(
            FACILITY_ID,
            lit(side).alias("sides"),
            posexplode(values).alias("column", "value"),
        )
        for df, side in ((before, _BEFORE), (after, _AFTER))
    )
    changed_bit = when(
        col("sides") != (_BEFORE | _AFTER), expr("shiftleft(1L, column)")
    ).otherwise(0)
    diff_df = (
        unpivoted_df.groupBy(FACILITY_ID, "column", "value")
        .agg(bit_or("sides").alias("sides"))
        .groupBy(FACILITY_ID)
        .agg(bit_or("sides").alias("sides"), bit_or(changed_bit).alias("differing"))
        .filter(col("differing") != 0)
    )
    sides = col("sides")
    change_type = case_when(
        [(sides == _AFTER, "added"), (sides == _BEFORE, "removed")], default="changed"
    )
    changed_columns = F.filter(
        lit(list(columns)),
        lambda _, i: (change_type == "changed") & (getbit("differing", i) == 1),
    )
    return diff_df.select(
        FACILITY_ID,
        change_type.alias("change"),
        changed_columns.alias("changed_columns"),
    )


def _cast_to_string(name: str, dtype: str) -> Column:
    # Adding zero normalizes -0.0 to 0.0; the two are equal but cast to different strings.
    return (col(name) + 0.0 if dtype == "double" else col(name)).cast("string")


def preview_update_changes(registry: Curation, updates: DataFrame) -> DataFrame:
    """Return the changes that ``updates`` would make to the curated facilities. Only the updated ids are curated."""
    before = registry.restricted_to(
        updates.dropna(subset=FACILITY_UPDATE_REQUIRED_COLUMNS)
    )
    after = registry.with_extract(
        FACILITIES, get_open_facilities(get_latest_updates(updates))
    )
    return diff_facilities(before.facilities, after.facilities)
