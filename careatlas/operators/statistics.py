"""Counts, capacities and densities by territory, group and legal entity.

Each facility, equipment and activity row is counted once. See ``operators.reconciliation`` for the previously
published figures, which were inflated by join fan-out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    grouping,
    lit,
    map_from_entries,
    row_number,
    size,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    when,
)

from careatlas.functions.codes import pad_id
from careatlas.functions.numbers import rounded_ratio
from careatlas.operators.listings import filter_equal, filter_like
from careatlas.registry import Registry
from careatlas.schemas import FACILITY_ID
from careatlas.session import checkpoint_to_shared_dir

MAX_RANKING_ROWS = 50
PER_INHABITANTS = 100_000


def sum_or_zero(column: Column | str) -> Column:
    return coalesce(F.sum(column), lit(0))


def department_label() -> Column:
    """Return an aggregate that deterministically picks one spelling of the department name."""
    return F.min("libdepartement").alias("libdepartement")


def with_population(df: DataFrame, registry: Registry) -> DataFrame:
    """Add the ``population`` of each row's department."""
    populations = registry.departments.select(
        col("code_dept").alias("departement"), "population"
    )
    return df.join(populations, "departement", "left")


def filter_by_department(
    df: DataFrame, registry: Registry, departement: str | None
) -> DataFrame:
    """Filter to ``departement`` if given, raising ``ValueError`` if it is not one of the region's codes."""
    if departement and departement not in registry.region.codes:
        raise ValueError(
            f"{departement!r} is not a department of {registry.region.name}"
        )
    return filter_equal(df, departement=departement)


def region_stats(registry: Registry) -> DataFrame:
    """Return one row with facility, equipment and activity counts, departments with facilities, and population."""
    counts = registry.facility_totals().agg(
        sum_or_zero("n_rows").alias("total_etablissements"),
        count_distinct("departement").alias("nb_departements"),
        sum_or_zero("n_equip").alias("total_equipements"),
        sum_or_zero("n_activ").alias("total_soins"),
    )
    return counts.withColumn(
        "population_region", registry.departments.agg(F.sum("population")).scalar()
    )


def region_capacity_stats(registry: Registry) -> DataFrame:
    """Return one row with facility, equipment and activity counts, installed capacity and the geolocated count."""
    return registry.facility_totals().agg(
        sum_or_zero("n_rows").alias("total_etablissements"),
        sum_or_zero("n_equip").alias("total_equipements"),
        sum_or_zero("n_activ").alias("total_activites"),
        F.sum("capacity").alias("capacite_totale"),
        count_distinct("departement").alias("nb_departements"),
        sum_or_zero(when(col("latitude").isNotNull(), col("n_rows"))).alias(
            "nb_geolocalises"
        ),
    )


def facility_child_counts(registry: Registry) -> DataFrame:
    """Return equipment and activity row counts and total capacity (null if unknown) per facility id."""
    totals = registry.facility_totals().dropna(subset=FACILITY_ID)
    return totals.groupBy(FACILITY_ID).agg(
        *[F.sum(c).alias(c) for c in ("n_equip", "n_activ", "capacity")]
    )


def _aggregate_presence_flags(
    flags: DataFrame, territory_columns: Sequence[str]
) -> DataFrame:
    """Count facility rows, ids with equipment and ids with care per territory, with the max commune population."""
    per_id = flags.groupBy(
        *territory_columns, FACILITY_ID, "has_equipment", "has_care"
    ).agg(
        department_label(),
        count("*").alias("nb"),
        F.max("population").alias("population"),
    )
    return per_id.groupBy(*territory_columns).agg(
        department_label(),
        F.sum("nb").alias("nb_etablissements"),
        count_if("has_equipment").alias("nb_avec_equipements"),
        count_if("has_care").alias("nb_avec_soins"),
        F.max("population").alias("population"),
    )


def department_stats(registry: Registry, departement: str | None = None) -> DataFrame:
    """Return facility counts (total, with equipment, with care activities) and population per department."""
    flags = filter_by_department(registry.facility_flags(), registry, departement)
    counts = _aggregate_presence_flags(flags, ["departement"]).drop("population")
    return with_population(counts, registry).orderBy(
        desc("nb_etablissements"), "departement"
    )


def commune_stats(registry: Registry, commune: str | None = None) -> DataFrame:
    """Return the ``department_stats`` counts per department and commune name; null names are grouped together."""
    territory_columns = ["departement", "nom_commune"]
    counts = _aggregate_presence_flags(
        filter_equal(registry.facility_flags(), nom_commune=commune), territory_columns
    )
    return counts.orderBy(desc("nb_etablissements"), *territory_columns)


def department_capacity_stats(registry: Registry) -> DataFrame:
    """Return the distinct facility count, equipment count, capacity and care activity count per department."""
    return (
        registry.facility_totals()
        .groupBy("departement")
        .agg(
            department_label(),
            count_distinct(FACILITY_ID).alias("nb_etablissements"),
            F.sum("n_equip").alias("nb_equipements"),
            F.sum("capacity").alias("capacite_totale"),
            F.sum("n_activ").alias("nb_activites"),
        )
        .orderBy(desc("nb_etablissements"), "departement")
    )


def department_overview(registry: Registry) -> DataFrame:
    """Enrich the department table with facility, equipment and activity counts, capacity and per-capita densities."""
    count_columns = {
        "nb_etablissements": "n_rows",
        "nb_equipements": "n_equip",
        "nb_activites": "n_activ",
    }
    totals = (
        registry.facility_totals()
        .groupBy(col("departement").alias("code_dept"))
        .agg(
            *(F.sum(measure).alias(name) for name, measure in count_columns.items()),
            F.sum("capacity").alias("capacite_totale"),
        )
    )
    overview = (
        registry.departments.drop("region")
        .join(totals, "code_dept", "left")
        .fillna(dict.fromkeys(count_columns, 0))
    )
    return overview.select(
        "*",
        rounded_ratio(
            "nb_etablissements", "population", PER_INHABITANTS, places=2
        ).alias("etablissements_pour_100000"),
        try_divide(col("capacite_totale") * PER_INHABITANTS, "population").alias(
            "places_pour_100000"
        ),
    )


def territory_rollup(registry: Registry) -> DataFrame:
    """Roll up facilities, equipment, activities and capacity per facility group by commune, department and region."""
    level = (
        when(grouping("departement") == 1, "region")
        .when(grouping("code_insee") == 1, "departement")
        .otherwise("commune")
    )
    grouping_sets = [
        ["departement", "code_insee", "groupe"],
        ["departement", "groupe"],
        ["groupe"],
    ]
    summary = (
        registry.facility_totals()
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            count_distinct(FACILITY_ID).alias("nb_etablissements"),
            F.sum("n_equip").alias("nb_equipements"),
            F.sum("n_activ").alias("nb_activites"),
            F.sum("capacity").alias("capacite_totale"),
            level.alias("level"),
        )
    )
    return summary.select("level", *summary.columns[:-1])


def legal_entity_portfolios(registry: Registry) -> DataFrame:
    """Summarize each legal entity's facilities, equipment and activities, with its share of regional capacity."""
    portfolios = checkpoint_to_shared_dir(
        registry.facility_totals()
        .groupBy(pad_id("nofinessej").alias("nofinessej"))
        .agg(
            count_distinct(FACILITY_ID).alias("nb_etablissements"),
            size(collect_set("departement")).cast("long").alias("nb_departements"),
            sort_array(collect_set("groupe")).alias("groupes"),
            F.sum("n_equip").alias("nb_equipements"),
            F.sum("n_activ").alias("nb_activites"),
            F.sum("capacity").alias("capacite"),
        )
    )
    share = try_divide("capacite", portfolios.agg(F.sum("capacite")).scalar())
    return portfolios.dropna(subset="nofinessej").withColumn("capacity_share", share)


def equipment_group_stats(registry: Registry) -> DataFrame:
    """Return the row count and capacity per equipment group, ordered by descending row count."""
    groups = registry.equipment.groupBy("groupe_equipement")
    stats = groups.agg(count("*").alias("nb"), F.sum("capinstot").alias("capacite"))
    return stats.orderBy(desc("nb"), "groupe_equipement")


def value_counts(df: DataFrame, column: str, count_column: str = "nb") -> DataFrame:
    """Count each non-null value of ``column``, ordered by descending count, then by value."""
    # Drop nulls by filtering on the count, so Catalyst does not re-evaluate a derived column in a pushed-down filter.
    counts = (
        df.groupBy(column)
        .agg(count(column).alias(count_column))
        .filter(col(count_column) > 0)
    )
    return counts.orderBy(desc(count_column), column)


def get_most_frequent_values(
    df: DataFrame, column: str, k: int = 10, count_column: str = "nb"
) -> DataFrame:
    """Return the ``k`` most frequent non-null values of ``column``."""
    if not 1 <= k <= MAX_RANKING_ROWS:
        raise ValueError(f"k must be from 1 to {MAX_RANKING_ROWS}, not {k}")
    return value_counts(df, column, count_column).limit(k)


def facility_density(
    registry: Registry, departement: str | None = None, groupe: str | None = None
) -> DataFrame:
    """Compute facilities per 100,000 inhabitants by department and group; ``groupe`` is a search pattern."""
    facilities = filter_like(
        filter_equal(registry.facilities, departement=departement), "groupe", groupe
    )
    counts = facilities.groupBy("departement", "groupe").agg(
        department_label(), count("*").alias("nb_etablissements")
    )
    density = rounded_ratio(
        "nb_etablissements", "population", PER_INHABITANTS, places=2
    )
    return (
        with_population(counts, registry)
        .select(
            "departement", "libdepartement", "groupe", "nb_etablissements", "population"
        )
        .withColumn("etablissements_pour_100000", density)
        .orderBy("departement", desc("nb_etablissements"), "groupe")
    )


def capacity_density(registry: Registry) -> DataFrame:
    """Compute capacity per 100,000 inhabitants and regional share for every department and equipment group."""
    capacities = registry.equipment.groupBy("groupe_equipement", "departement").agg(
        F.sum("capinstot").alias("places")
    )
    per_group = capacities.groupBy("groupe_equipement").agg(
        map_from_entries(collect_list(struct("departement", "places"))).alias(
            "by_department"
        ),
        F.sum("places").alias("regional"),
    )
    group_department_pairs = per_group.withColumn(
        "departement", explode(lit(registry.region.codes))
    )
    capacity = coalesce(try_element_at("by_department", col("departement")), lit(0.0))
    return with_population(group_department_pairs, registry).select(
        "departement",
        "groupe_equipement",
        capacity.alias("capacite"),
        "population",
        try_divide(capacity * PER_INHABITANTS, "population").alias(
            "places_pour_100000"
        ),
        try_divide(capacity, "regional").alias("share_of_region"),
    )


def rank_facilities_by_capacity(registry: Registry, k: int = 10) -> DataFrame:
    """Return the top ``k`` facilities by capacity for each department and equipment group.

    Spark's window group limit keeps only each task's top ``k`` rows per group before the ranking shuffle.
    """
    partition_columns = ["departement", "groupe_equipement"]
    capacities = registry.equipment.groupBy(*partition_columns, FACILITY_ID).agg(
        F.sum("capinstot").alias("capacite")
    )
    position = row_number().over(
        Window.partitionBy(*partition_columns).orderBy(desc("capacite"), FACILITY_ID)
    )
    ranked = capacities.dropna(subset="capacite").withColumn("position", position)
    return ranked.filter(col("position") <= k).select(
        *partition_columns, "position", FACILITY_ID, "capacite"
    )
