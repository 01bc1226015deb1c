"""Deduplicate to one record per facility id and per commune key, using aggregations so hot keys add no extra cost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from careatlas.functions.numbers import iso_date
from careatlas.operators.cleaning import with_padded_id
from careatlas.operators.curation import find_hot_facility_ids
from careatlas.operators.relational import get_latest_per_key
from careatlas.operators.skew import salted_join
from careatlas.schemas import FACILITY_FIELDS, FACILITY_ID

_COMMUNE_DEDUP_ORDER = (
    "population",
    "nom_commune",
    "latitude_commune",
    "longitude_commune",
)


def get_latest_facility_records(raw_facilities: DataFrame) -> DataFrame:
    """Return the most recently modified record for each zero-padded facility id, across all regions.

    An invalid ``datemaj`` sorts first. Ties go to the greatest row, comparing its columns in order as raw strings.
    """
    dated_df = (
        with_padded_id(raw_facilities)
        .dropna(subset=FACILITY_ID)
        .withColumn("_edited", iso_date("datemaj"))
    )
    order_columns = dict.fromkeys(
        ["_edited", *FACILITY_FIELDS, *raw_facilities.columns]
    )
    return get_latest_per_key(dated_df, FACILITY_ID, list(order_columns)).select(
        *raw_facilities.columns
    )


def get_discarded_records(raw_facilities: DataFrame, latest_df: DataFrame) -> DataFrame:
    """Return the facility rows with no exact match in ``latest_df``, with zero-padded ids and a discard ``reason``."""
    record = struct(*raw_facilities.columns)
    retained_df = latest_df.select(FACILITY_ID, record.alias("_kept"))
    joined_df = salted_join(
        with_padded_id(raw_facilities),
        retained_df,
        FACILITY_ID,
        "left",
        find_hot_facility_ids(raw_facilities),
    )
    reason = when(col(FACILITY_ID).isNull(), "missing_nofinesset").otherwise(
        "superseded"
    )
    return joined_df.filter(~record.eqNullSafe(col("_kept"))).select(
        *raw_facilities.columns, reason.alias("reason")
    )


def deduplicate_communes(communes: DataFrame) -> DataFrame:
    """Keep the curated row with the largest population per commune key; break ties by name, latitude and longitude."""
    return get_latest_per_key(
        communes.dropna(subset="code_insee"), "code_insee", _COMMUNE_DEDUP_ORDER
    )
