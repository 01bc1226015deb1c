"""Record linkage for merged communes and for sites with multiple facility ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    when,
)

from careatlas.functions.codes import pad_commune_key
from careatlas.functions.text import folded
from careatlas.operators.cleaning import with_commune_key, with_padded_id
from careatlas.operators.graphs import resolve_chains, connected_components
from careatlas.operators.skew import broadcast_if_small, salted_join
from careatlas.schemas import FACILITIES, FACILITY_ID
from careatlas.session import materialized

_SIRET_PATTERN = r"\A\d{14}\z"


def find_commune_successors(commune_codes: DataFrame, communes: DataFrame) -> DataFrame:
    """Map each former ``code_insee`` to the ``current_code`` it was merged into, with the number of ``hops``."""
    current_codes = communes.select(
        col("code_insee").alias("target"), lit(True).alias("arrived")
    ).distinct()
    links = (
        commune_codes.select(
            pad_commune_key("com").alias("node"),
            pad_commune_key("comparent").alias("target"),
        )
        .filter("node <> target")
        .groupBy("node")
        .agg(F.min("target").alias("target"))
        .join(current_codes, "target", "left")
        .fillna({"arrived": False})
        .join(communes.select(col("code_insee").alias("node")), "node", "left_anti")
    )
    return resolve_chains(links).toDF("code_insee", "current_code", "hops")


def resolve_former_communes(
    raw_facilities: DataFrame, communes: DataFrame, commune_codes: DataFrame
) -> DataFrame:
    """Return facilities whose commune key is not in the curated ``communes``, with the current key if known."""
    facility_communes = with_commune_key(with_padded_id(raw_facilities)).select(
        FACILITY_ID, "code_insee"
    )
    current_codes = broadcast_if_small(communes.select("code_insee"))
    unmatched = (
        facility_communes.join(current_codes, "code_insee", "left_anti")
        .dropna()
        .distinct()
    )
    successors = broadcast_if_small(find_commune_successors(commune_codes, communes))
    return unmatched.join(successors, "code_insee", "left").select(
        FACILITY_ID, "code_insee", "current_code", "hops"
    )


def _build_site_match_keys(raw_facilities: DataFrame) -> DataFrame:
    """Return ``(nofinesset, mark)`` with up to two match keys per row: its SIRET, and its name plus address."""
    normalized = with_commune_key(raw_facilities).withColumns(
        {"rs": folded("rs"), "voie": folded("voie")}
    )
    # Normalized text contains no newlines, so the delimiter cannot cause key collisions.
    address_key = concat("rs", lit("\n"), "voie", lit("\n"), "code_insee")
    match_keys = array(
        when(col("siret").rlike(_SIRET_PATTERN), col("siret")),
        when((col("rs") != "") & (col("voie") != ""), address_key),
    )
    return normalized.select(FACILITY_ID, explode(match_keys).alias("mark")).dropna(
        subset="mark"
    )


def find_duplicate_clusters(raw_facilities: DataFrame) -> DataFrame:
    """Cluster facility ids by site, returning each id with its cluster's minimum id and size.

    Ids sharing a match key are linked to the minimum id rather than pairwise, so the edge count stays
    linear instead of quadratic even when millions of ids share a key.
    """
    facilities = with_padded_id(
        FACILITIES.conform(raw_facilities).dropna(subset=FACILITY_ID)
    )
    match_keys = materialized(_build_site_match_keys(facilities))
    id_ranges = match_keys.groupBy("mark").agg(
        F.min(FACILITY_ID).alias("left"), F.max(FACILITY_ID).alias("greatest")
    )
    shared_keys = id_ranges.filter("left <> greatest").drop("greatest")
    edges = salted_join(
        match_keys.withColumnRenamed(FACILITY_ID, "right"), shared_keys, "mark"
    )

    members = connected_components(edges).withColumnRenamed("node", FACILITY_ID)
    clusters = members.groupBy("component").agg(
        F.min(FACILITY_ID).alias("cluster_id"), count("*").alias("cluster_size")
    )
    clustered = salted_join(members, clusters, "component")
    return (
        facilities.select(FACILITY_ID)
        .distinct()
        .join(clustered, FACILITY_ID, "left")
        .select(
            FACILITY_ID,
            coalesce("cluster_id", FACILITY_ID).alias("cluster_id"),
            coalesce("cluster_size", lit(1)).alias("cluster_size"),
        )
    )
