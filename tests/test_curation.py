"""Test curation rules and statistics on registries small enough to verify by hand."""

from __future__ import annotations

import logging

import pytest

from careatlas import Curation, Region, Settings
from careatlas.operators import (
    cleaning,
    curation,
    listings,
    lookups,
    reconciliation,
    statistics,
)
from careatlas.operators.listings import Page
from careatlas.rules import FACILITY_RULES
from careatlas.schemas import (
    ACTIVITIES,
    EQUIPMENT,
    FACILITIES,
    PUBLISHED_TABLES,
    MissingColumnsError,
)
from tests.support import bag, build_curation, extract, collect_tuples

BASE_FACILITY = {"nofinesset": "310000001", "departement": "31", "commune": "1"}


@pytest.fixture(scope="module")
def namesakes(spark):
    """Build three facilities in two same-named communes; the first has three equipment rows and two activities."""
    return build_curation(
        spark,
        facilities=[
            BASE_FACILITY,
            BASE_FACILITY | {"nofinesset": "310000002"},
            {"nofinesset": "90000003", "departement": "9", "commune": "1.0"},
        ],
        equipment=[
            *[
                {"nofinesset": "310000001", "libde": "EHPAD", "capinstot": capacity}
                for capacity in ("10", "20", None)
            ],
            {"nofinesset": "090000003", "capinstot": "5"},
        ],
        activities=[
            {"nofinesset": "310000001", "libactivite": label}
            for label in ("Greffe", "Cancer")
        ],
        communes=[
            {
                "code_insee": "31001",
                "dep_code": "31",
                "nom_standard": "Montaut",
                "population": "12000",
            },
            {
                "code_insee": "9001",
                "dep_code": " 9",
                "nom_standard": "Montaut",
                "population": "950",
            },
            {"code_insee": "11001", "dep_code": "11", "population": "n/c"},
        ],
    )


def test_curated_tables_match_declared_schemas(namesakes):
    for table in PUBLISHED_TABLES:
        assert (
            namesakes.table(table).schema.simpleString() == table.schema.simpleString()
        )


def test_facilities_are_deduplicated_after_id_padding_and_before_other_cleaning(spark):
    facility = {"nofinesset": "090000001", "departement": "09"}
    duplicates = [
        facility,
        facility | {"nofinesset": "90000001"},
        facility | {"siret": "1", "datemaj": "2025-01-01"},
    ]
    registry = build_curation(
        spark, facilities=[*duplicates, facility | {"departement": "9"}]
    )
    assert (
        collect_tuples(registry.facilities, "nofinesset", "departement")
        == [("090000001", "09")] * 2
    )


def test_equipment_is_deduplicated_on_raw_columns_and_activities_on_selected_columns(
    spark,
):
    child_row = {"nofinesset": "090000001"}
    variants = [
        child_row,
        child_row,
        {"nofinesset": "90000001"},
        child_row | {"datemaj": "x", "datemeo": "x"},
    ]
    registry = build_curation(
        spark,
        facilities=[child_row | {"departement": "09"}],
        equipment=variants,
        activities=variants,
    )
    assert (registry.equipment.count(), registry.activities.count()) == (3, 1)


def test_null_join_keys_do_not_match(spark):
    registry = build_curation(
        spark,
        facilities=[{"departement": "31"}],
        equipment=[{}],
        communes=[{"nom_standard": "Nulle part"}],
    )
    assert collect_tuples(
        registry.facilities, "nofinesset", "code_insee", "nom_commune"
    ) == [(None, None, None)]
    assert registry.equipment.isEmpty()


def test_region_and_rules_are_configurable(spark):
    settings = Settings(
        Region("Corse", (("2A", "Corse-du-Sud"),)),
        FACILITY_RULES.extended({"Bains": ["therme"]}),
    )
    registry = build_curation(
        spark,
        settings,
        facilities=[BASE_FACILITY, {"departement": "2A", "libcategetab": "Thermes"}],
    )
    assert collect_tuples(registry.facilities, "departement", "groupe") == [
        ("2A", "Bains")
    ]
    assert collect_tuples(registry.departments) == [
        ("2A", "Corse-du-Sud", None, "Corse")
    ]


@pytest.mark.parametrize("column", FACILITIES.needed)
def test_missing_required_column_is_named_in_error(namesakes, column):
    with pytest.raises(
        MissingColumnsError, match=f"facilities extract lacks the column.* {column}"
    ):
        curation.curate_facilities(
            namesakes.extract(FACILITIES).drop(column), namesakes.communes
        )


def test_reprojection_error_names_missing_coordinate_column(spark):
    with pytest.raises(MissingColumnsError, match="coordyet"):
        cleaning.with_degrees(extract(spark, FACILITIES, []).drop("coordyet"))


def test_missing_optional_column_defaults_to_null(namesakes):
    registry = namesakes.with_extract(
        EQUIPMENT, namesakes.extract(EQUIPMENT).drop("libta")
    )
    assert collect_tuples(registry.equipment, "libta") == [(None,)] * 4


def test_department_population_defaults_to_zero_with_communes_and_null_without(
    namesakes,
):
    departments = collect_tuples(
        listings.list_departments(namesakes), "code_dept", "population"
    )
    assert len(departments) == 13
    assert departments[:3] == [("09", 950), ("11", 0), ("12", None)]


def test_missing_commune_extract_logs_warning_and_leaves_population_null(
    spark, tmp_path, caplog
):
    with caplog.at_level(logging.WARNING):
        departments_df = Curation.from_parquet(spark, str(tmp_path)).departments
    assert collect_tuples(departments_df, "population") == [(None,)] * 13
    assert "no commune extract" in caplog.text


def test_department_counts_with_and_without_join_fanout(namesakes):
    count_columns = ("nb_etablissements", "nb_avec_equipements", "nb_avec_soins")
    assert collect_tuples(
        statistics.department_stats(namesakes, "31"), *count_columns
    ) == [(2, 1, 1)]
    assert collect_tuples(
        reconciliation.department_stats(namesakes, "31"), *count_columns
    ) == [(7, 1, 1)]


def test_department_capacities_with_and_without_join_fanout(namesakes):
    assert collect_tuples(statistics.department_capacity_stats(namesakes))[0] == (
        "31",
        None,
        2,
        3,
        30.0,
        2,
    )
    assert collect_tuples(reconciliation.department_capacity_stats(namesakes))[0] == (
        "31",
        None,
        2,
        6,
        60.0,
        6,
    )


def test_same_named_communes_are_merged_only_in_legacy_stats(namesakes):
    columns = ("nb_etablissements", "population")
    assert collect_tuples(statistics.commune_stats(namesakes, "Montaut"), *columns) == [
        (2, 12000),
        (1, 950),
    ]
    assert collect_tuples(
        reconciliation.commune_stats(namesakes, "Montaut"), *columns
    ) == [(8, "950")]
    assert statistics.commune_stats(namesakes, "montaut").isEmpty()


def test_fanout_counts_beyond_32_bits_are_computed_without_materializing_join(
    spark, namesakes
):
    def make_child_df(label_column):
        return spark.range(100_000).selectExpr(
            "'310000002' AS nofinesset", f"string(id) AS {label_column}"
        )

    registry = namesakes.with_extract(EQUIPMENT, make_child_df("libde")).with_extract(
        ACTIVITIES, make_child_df("libactivite")
    )
    assert collect_tuples(
        reconciliation.department_stats(registry, "31"), "nb_etablissements"
    ) == [(10**10 + 1,)]


def test_density_filters_by_department_and_group_pattern(namesakes):
    density_df = statistics.facility_density(
        namesakes, departement="9", groupe="AUT_ES"
    )
    assert collect_tuples(density_df, "departement", "etablissements_pour_100000") == [
        ("09", 105.26)
    ]
    assert statistics.facility_density(namesakes, groupe="ville").isEmpty()


def test_facility_details_and_lookup_by_id(spark, namesakes):
    details_df = lookups.get_facility_details(
        namesakes, lookups.create_id_df(spark, "310000001", "310000002", "000000000")
    )
    summary_df = details_df.selectExpr(
        "nofinesset", "size(equipements) AS e", "activites.libactivite", "a_equipements"
    )
    assert bag(summary_df) == [
        ("310000001", 3, ["Cancer", "Greffe"], True),
        ("310000002", 0, [], False),
    ]
    matched_df = lookups.lookup_facilities(
        namesakes, lookups.create_id_df(spark, "90000003")
    )
    assert collect_tuples(matched_df, "nofinesset", "code_insee") == [
        ("090000003", "09001")
    ]


@pytest.mark.parametrize(
    "call",
    [
        lambda registry: Page(limit=0),
        lambda registry: Page(limit=1001),
        lambda registry: Page(offset=-1),
        lambda registry: listings.list_facilities(registry, groupe="soins de ville"),
        lambda registry: statistics.department_stats(registry, "75"),
        lambda registry: reconciliation.department_stats(registry, "75"),
        lambda registry: statistics.get_most_frequent_values(
            registry.activities, "libactivite", k=0
        ),
        lambda registry: statistics.get_most_frequent_values(
            registry.activities, "libactivite", k=51
        ),
    ],
)
def test_out_of_range_arguments_raise_value_error(namesakes, call):
    with pytest.raises(ValueError):
        call(namesakes)
