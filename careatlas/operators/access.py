"""Healthcare access metrics for the communes of a region. ``communes`` is the curated commune lookup table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    try_divide,
    when,
)

from careatlas.functions.codes import extract_department_code
from careatlas.functions.geo import distance_km, is_in_mainland
from careatlas.operators import spatial
from careatlas.operators.relational import get_first_per_key, with_computed
from careatlas.operators.statistics import PER_INHABITANTS, sum_or_zero
from careatlas.regions import Region
from careatlas.registry import Registry
from careatlas.schemas import FACILITY_ID
from careatlas.session import materialized

_SITE_COLUMNS = (FACILITY_ID, "latitude", "longitude")


def _filter_communes_by_region(communes: DataFrame, region: Region) -> DataFrame:
    return communes.filter(extract_department_code("code_insee").isin(region.codes))


def _get_commune_populations(communes: DataFrame, region: Region) -> DataFrame:
    return (
        _filter_communes_by_region(communes, region)
        .groupBy("code_insee")
        .agg(F.max("population").alias("people"))
    )


def get_commune_centres(communes: DataFrame, region: Region) -> DataFrame:
    """Return one spatial join origin per commune in the region, using its smallest non-null centre coordinates."""
    centres = _filter_communes_by_region(communes, region).selectExpr(
        "code_insee AS origin",
        "latitude_commune AS origin_latitude",
        "longitude_commune AS origin_longitude",
    )
    return get_first_per_key(centres.dropna(), "origin")


def count_communes_without_service(
    registry: Registry, communes: DataFrame
) -> DataFrame:
    """Count the communes with no facility of a group, and their population, per department and facility group."""
    groups_by_commune = registry.facilities.groupBy("code_insee").agg(
        collect_set("groupe").alias("offered")
    )
    is_unserved = col("offered").isNull() | ~array_contains("offered", col("groupe"))
    return (
        _get_commune_populations(communes, registry.region)
        .join(groups_by_commune, "code_insee", "left")
        .withColumn("groupe", explode(lit(registry.settings.facility_rules.groups)))
        .groupBy(extract_department_code("code_insee").alias("departement"), "groupe")
        .agg(
            count("*").alias("nb_communes"),
            count_if(is_unserved).alias("nb_communes_without"),
            sum_or_zero(when(is_unserved, col("people"))).alias("population_without"),
        )
    )


def find_nearest_care(
    registry: Registry, communes: DataFrame, activity_group: str
) -> DataFrame:
    """Find each commune's nearest facility that is authorised for an activity group and within mainland bounds."""
    authorised_df = registry.activities.filter(
        col("groupe_activites") == activity_group
    )
    providers = with_computed(authorised_df, "plausible", is_in_mainland()).filter(
        "plausible"
    )
    centres = get_commune_centres(communes, registry.region)
    return spatial.find_nearest_points(
        centres, providers, FACILITY_ID
    ).withColumnRenamed("origin", "code_insee")


def _aggregate_capacity_by_site(registry: Registry, equipment_group: str) -> DataFrame:
    """Sum an equipment group's capacity into ``places`` per facility and location, so a large facility is one point.

    The result is materialized because points in dense areas are salted by row content, and a recomputed
    floating-point sum may differ in its last digit.
    """
    return materialized(
        registry.equipment_of(equipment_group)
        .groupBy(*_SITE_COLUMNS)
        .agg(F.sum("capinstot").alias("places"))
    )


def _fill_missing_communes(centres: DataFrame, metrics_df: DataFrame) -> DataFrame:
    filled_df = centres.select("origin").join(metrics_df, "origin", "left").fillna(0)
    return filled_df.withColumnRenamed("origin", "code_insee")


def compute_capacity_within_radius(
    registry: Registry, communes: DataFrame, equipment_group: str, radius_km: float
) -> DataFrame:
    """Compute the facility count and capacity of an equipment group within a radius of each commune's centre."""
    centres = get_commune_centres(communes, registry.region)
    capacity_df = (
        spatial.join_within_radius(
            centres, _aggregate_capacity_by_site(registry, equipment_group), radius_km
        )
        .groupBy("origin")
        .agg(
            count_distinct(FACILITY_ID).alias("nb_etablissements"),
            F.sum("places").alias("capacite"),
        )
    )
    return _fill_missing_communes(centres, capacity_df)


def compute_capacity_accessibility(
    registry: Registry, communes: DataFrame, equipment_group: str, radius_km: float
) -> DataFrame:
    """Compute each commune's accessible capacity per 100,000 inhabitants, accounting for neighbouring demand.

    Uses the two-step floating catchment area method (Luo and Wang, 2003): each site's capacity is divided by
    the population within the radius, then each commune sums the ratios of the sites within its own radius.
    """
    region = registry.region
    populations = _get_commune_populations(communes, region).withColumnRenamed(
        "code_insee", "origin"
    )
    centres = materialized(
        get_commune_centres(communes, region).join(populations, "origin")
    )
    supply_ratios = (
        spatial.join_within_radius(
            centres, _aggregate_capacity_by_site(registry, equipment_group), radius_km
        )
        .groupBy(*_SITE_COLUMNS, "places")
        .agg(
            try_divide(col("places") * PER_INHABITANTS, F.sum("people")).alias("share")
        )
    )
    sites_by_origin = spatial.join_within_radius(
        centres, materialized(supply_ratios), radius_km
    ).groupBy("origin")
    return _fill_missing_communes(
        centres, sites_by_origin.agg(F.sum("share").alias("places_pour_100000"))
    )


def find_misplaced_facilities(
    registry: Registry, max_distance_km: float = 20.0
) -> DataFrame:
    """Return the facility rows located more than ``max_distance_km`` from the centre of their own commune."""
    distance = distance_km(
        "latitude", "longitude", "latitude_commune", "longitude_commune"
    )
    distances_df = with_computed(registry.facilities, "distance_km", distance)
    return distances_df.filter(col("distance_km") > max_distance_km).select(
        FACILITY_ID,
        "code_insee",
        "longitude",
        "latitude",
        "distance_km",
        (~is_in_mainland()).alias("out_of_bounds"),
    )
