"""Test the batch jobs end to end from delimited files, including interruptions and reruns."""

from __future__ import annotations

import json
import logging
import re
from datetime import UTC, datetime
from pathlib import Path

import pytest

from careatlas import Curation, Region, StoredRegistry, cli
from careatlas.operators import lookups, reconciliation, statistics
from careatlas.plans import (
    consolidate,
    export,
    prepare,
    publish,
    rebuild,
    refresh,
    store,
)
from careatlas.queries.catalog import QUERIES
from careatlas.schemas import (
    ACTIVITY_TABLE,
    EQUIPMENT,
    EQUIPMENT_TABLE,
    FACILITY_TABLE,
    FACILITY_UPDATE_SCHEMA,
    MissingColumnsError,
)
from careatlas.sources.tables import create_literal_table
from careatlas.streaming.equipment import load_streamed_equipment
from tests.support import (
    assert_same_table,
    bag,
    build_curation,
    extract,
    get_query_plan,
    collect_tuples,
)

# Synthetic extracts used as test input.
EXTRACTS = {
    "facilities": (
        "departement;nofinesset;rs;commune;libcategetab;coordxet;coordyet;extra\n"
        '9;90000001;"Two\nlines; ""quoted""";1;Pharmacie;574960;6277723;x\n'
        "31;310000002;NA;1;EHPAD;0;0;x\n"
        "75;750000003;Elsewhere;1;EHPAD;;;x\n"
    ),
    "equipment": "nofinesset;libde;capinstot\n310000002;EHPAD;40\n310000002;Cure;n/c\n750000003;Cure;1\n",
    "activities": "nofinesset;libactivite\n090000001;Greffe\n",
    "communes": "code_insee,nom_standard,dep_code,reg_code,population,latitude_centre\n9001,Montaut,9,76,950,43\n",
}
EXPECTED_ROW_COUNTS = [
    ("activites", 1, 1, 1),
    ("departements", 13, 13, 13),
    ("equipements", 2, 1, 1),
    ("etablissements", 2, 2, 2),
]
EXPECTED_VALIDATION_ROWS = [
    ("facilities_by_department", "09", None, 1.0),
    ("facilities_by_department", "31", None, 1.0),
    ("facilities_with_care", "all", None, 1.0),
    ("facility_count", "all", None, 2.0),
    ("geolocation_rate", "all", None, 50.0),
    ("top_activity_groups", "Greffe", None, 1.0),
    ("top_equipment_groups", "Cure", None, 1.0),
    ("top_equipment_groups", "Personnes âgées", None, 1.0),
]


@pytest.fixture
def input_dir(tmp_path) -> str:
    for name, content in EXTRACTS.items():
        (tmp_path / f"{name}.csv").write_text(content, encoding="utf-8")
    return str(tmp_path)


def updates(spark, *rows):
    """Build a DataFrame of facility updates from ``(update_id, day, nofinesset, departement, closed)`` tuples."""
    columns = ("update_id", "changed_at", "nofinesset", "departement", "closed")
    records = [
        dict(
            zip(columns, (update_id, day and datetime(2025, 1, day, tzinfo=UTC), *rest))
        )
        for update_id, day, *rest in rows
    ]
    values = [
        [record.get(name) for name in FACILITY_UPDATE_SCHEMA.names]
        for record in records
    ]
    return create_literal_table(spark, values, FACILITY_UPDATE_SCHEMA)


def test_interrupted_rebuild_can_be_rerun(spark, input_dir, output_dir, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(export, "write_delimited", raise_interrupted)
        rebuild.rebuild_registry(spark, input_dir, output_dir)
    assert cli.main(["rebuild", input_dir, output_dir]) == cli.SUCCEEDED
    assert (
        bag(publish.summarize_tables(StoredRegistry.open(spark, output_dir)))
        == EXPECTED_ROW_COUNTS
    )
    assert (
        Path(input_dir, "facilities.csv").read_text(encoding="utf-8")
        == EXTRACTS["facilities"]
    )


def test_prepare_then_store_matches_full_rebuild(spark, input_dir, output_dir):
    assert bag(prepare.prepare_exports(spark, input_dir, output_dir)) == [
        ("activites", "09", 1, 1, 1),
        ("equipements", "31", 2, 0, 0),
        ("etablissements", "09", 1, 1, 1),
        ("etablissements", "31", 1, 0, 0),
    ]
    assert (
        bag(store.store_registry(spark, input_dir, output_dir))
        == EXPECTED_VALIDATION_ROWS
    )
    assert (
        bag(publish.summarize_tables(StoredRegistry.open(spark, output_dir)))
        == EXPECTED_ROW_COUNTS
    )
    assert cli.main(["check", output_dir]) == cli.SUCCEEDED


def test_store_loads_compressed_exports(spark, input_dir, output_dir):
    export.export_tables(
        prepare.open_extracts(spark, input_dir), output_dir, compression="gzip"
    )
    assert {part.suffix for part in Path(output_dir, "exports").rglob("part-*")} == {
        ".gz"
    }
    assert (
        bag(store.store_registry(spark, input_dir, output_dir))
        == EXPECTED_VALIDATION_ROWS
    )
    assert bag(StoredRegistry.open(spark, output_dir).facilities, "rs") == bag(
        [('Two\nlines; "quoted"',), (None,)]
    )


def test_repeated_facility_columns_add_little_to_compressed_export_size(
    spark, tmp_path
):
    def measure_export_bytes(rows_per_facility):
        equipment_df = spark.range(
            2000 * rows_per_facility, numPartitions=1
        ).selectExpr("string(id % 2000) AS nofinesset")
        df = equipment_df.selectExpr("*", "sha2(nofinesset, 512) AS rs")
        export_dir = tmp_path / str(rows_per_facility)
        export.export_tables(
            StoredRegistry(spark, lambda _: df),
            str(export_dir),
            [EQUIPMENT_TABLE],
            "gzip",
        )
        assert bag(export.load_export(spark, str(export_dir), EQUIPMENT_TABLE)) == bag(
            df
        )
        return sum(part.stat().st_size for part in export_dir.rglob("part-*"))

    assert measure_export_bytes(5) < 1.5 * measure_export_bytes(1)


def test_compressed_export_supports_table_without_key_column(spark, output_dir):
    names_df = create_literal_table(spark, [("b",), ("a",), ("b",)], "rs string")
    export.export_tables(
        StoredRegistry(spark, lambda _: names_df), output_dir, [FACILITY_TABLE], "gzip"
    )
    assert bag(export.load_export(spark, output_dir, FACILITY_TABLE)) == bag(names_df)


def test_prepare_fails_on_missing_column_before_writing_output(
    spark, input_dir, output_dir
):
    Path(input_dir, "activities.csv").write_text("nofinesset;rsej\n1;x\n")
    with pytest.raises(
        MissingColumnsError, match="activities extract lacks the column.* libactivite"
    ):
        prepare.prepare_exports(spark, input_dir, output_dir)
    assert cli.main(["prepare", input_dir, output_dir]) == cli.BAD_INPUT
    assert not Path(output_dir).exists()


def test_missing_export_is_skipped_and_leaves_no_stale_rows(
    spark, input_dir, output_dir, caplog
):
    previous_registry = publish.publish_registry(
        prepare.open_extracts(spark, input_dir), output_dir
    )
    export.export_tables(
        previous_registry, output_dir, [FACILITY_TABLE, ACTIVITY_TABLE]
    )
    with caplog.at_level(logging.WARNING):
        validation_df = store.store_registry(spark, input_dir, output_dir)
    assert "skipping equipements" in caplog.text
    assert bag(validation_df) == EXPECTED_VALIDATION_ROWS[:-2]
    assert StoredRegistry.open(spark, output_dir).equipment.isEmpty()


def test_refresh_is_atomic_and_removes_emptied_departments(spark, output_dir):
    facilities = [
        {"nofinesset": "1", "departement": "09"},
        {"nofinesset": "2", "departement": "11"},
    ]
    curation = build_curation(spark, facilities=facilities, equipment=facilities)
    updates_df = updates(spark, (1, 1, "1", "09", True), (2, 1, "2", "12", False))
    before = publish.publish_registry(curation, output_dir)

    failing_df = spark.range(1).selectExpr(
        "'2' AS nofinesset", "string(raise_error('lost')) AS libde"
    )
    with pytest.raises(Exception, match="lost"):
        refresh.refresh_registry(
            curation.with_extract(EQUIPMENT, failing_df), updates_df, output_dir
        )
    assert bag(StoredRegistry.open(spark, output_dir).facilities, "departement") == [
        ("09",),
        ("11",),
    ]

    after = refresh.refresh_registry(curation, updates_df, output_dir)
    count_changes = [("09", 1, 0), ("11", 1, 0), ("12", 0, 1)]
    expected = [
        (table, *change)
        for table in ("equipements", "etablissements")
        for change in count_changes
    ]
    assert bag(refresh.compare_publications(before, after)) == expected


def test_published_registry_and_curation_return_same_query_results(
    spark, awkward_dir, output_dir
):
    curation = Curation.from_parquet(spark, awkward_dir)
    published = publish.publish_registry(curation, output_dir)
    queries = (
        statistics.department_stats,
        statistics.commune_stats,
        statistics.region_stats,
        statistics.region_capacity_stats,
        statistics.facility_child_counts,
        statistics.legal_entity_portfolios,
        statistics.territory_rollup,
        reconciliation.commune_stats,
        reconciliation.department_capacity_stats,
        lambda registry: lookups.get_facility_details(
            registry, lookups.create_id_df(spark, "90000010", "310000001")
        ),
        lambda registry: lookups.lookup_equipment(
            registry, spark.range(340000020, 340000999).toDF("nofinesset")
        ),
    )
    for query in queries:
        assert_same_table(query(published).toArrow(), query(curation).toArrow())


def test_population_correction_updates_published_density(spark, input_dir, output_dir):
    before = publish.publish_registry(
        prepare.open_extracts(spark, input_dir), output_dir
    )
    schema = "revision_id long, code_dept string, nom_dept string, population long"
    create_literal_table(
        spark, [(1, "09", "Ariège", 2000), (2, "99", "New", 1)], schema
    ).write.parquet(f"{input_dir}/updates")
    assert collect_tuples(
        statistics.facility_density(before, "09"), "etablissements_pour_100000"
    ) == [(105.26,)]
    assert cli.main(["correct", f"{input_dir}/updates", output_dir]) == cli.SUCCEEDED

    after = StoredRegistry.open(spark, output_dir)
    assert collect_tuples(
        statistics.facility_density(after, "09"), "etablissements_pour_100000"
    ) == [(50.0,)]
    assert (after.departments.count(), after.region) == (14, before.region)


def test_partial_export_is_published_without_materializing_raw_text(
    spark, input_dir, output_dir, stored_by_reader
):
    facilities_df = spark.range(1000).selectExpr(
        "string(id) AS nofinesset", "'31' AS departement", "'Two\\nlines' AS rs"
    )
    export.export_tables(
        StoredRegistry(spark, lambda _: facilities_df.coalesce(1)),
        output_dir,
        [FACILITY_TABLE],
    )
    store.store_registry(spark, input_dir, output_dir)
    assert bag(
        StoredRegistry.open(spark, output_dir).facilities, *facilities_df.columns
    ) == bag(facilities_df)
    assert stored_by_reader == [1]


def test_tables_with_key_violations_are_not_published(spark, output_dir):
    duplicate_key_curation = build_curation(
        spark,
        facilities=[
            {"nofinesset": "1", "departement": "31", "rs": name} for name in "ab"
        ],
    )
    with pytest.raises(ValueError, match="rows break the key of etablissements"):
        publish.publish_registry(
            duplicate_key_curation,
            output_dir,
            verify=lambda tables: consolidate.verify_keys(tables, output_dir),
        )
    with pytest.raises(FileNotFoundError):
        StoredRegistry.open(spark, output_dir)


def test_collect_command_signals_errors_and_writes_one_report_per_run(
    spark, sample_dir, empty_dir, output_dir
):
    assert cli.main(["collect", empty_dir, output_dir]) == cli.SUCCEEDED
    assert cli.main(["collect", sample_dir, output_dir]) == cli.FOUND_ERRORS
    assert len(list(Path(output_dir, "reports", "collection").iterdir())) == 2


def test_refresh_stream_and_profiles_commands_run_on_published_registry(
    spark, input_dir, output_dir
):
    publish.publish_registry(prepare.open_extracts(spark, input_dir), output_dir)
    updates(spark, (1, 1, "750000003", "34", False)).write.parquet(
        f"{input_dir}/updates"
    )
    assert (
        cli.main(
            ["refresh", input_dir, output_dir, "--updates", f"{input_dir}/updates"]
        )
        == cli.SUCCEEDED
    )

    extract(
        spark, EQUIPMENT, [{"nofinesset": "750000003", "libde": "Cure"}]
    ).write.parquet(f"{input_dir}/inbox")
    assert (
        cli.main(["stream", "equipment", f"{input_dir}/inbox", output_dir])
        == cli.SUCCEEDED
    )
    assert collect_tuples(
        load_streamed_equipment(spark, output_dir), "groupe_equipement", "departement"
    ) == [("Cure", "34")]

    assert cli.main(["profiles", output_dir]) == cli.SUCCEEDED
    lines = [
        line
        for file in Path(output_dir).glob("profiles/*/*.json")
        for line in file.read_bytes().splitlines()
    ]
    documents = {
        document["nofinesset"]: document for document in map(json.loads, lines)
    }
    assert documents.keys() == {"090000001", "310000002", "750000003"}
    assert documents["090000001"]["activites"] == [
        {"libactivite": "Greffe", "libmodalite": None, "nb": 1}
    ]


def test_rebuild_persists_custom_region(spark, input_dir, output_dir):
    region_path = Path(input_dir, "region.json")
    region_path.write_text('{"name": "Capitale", "departments": {"75": "Paris"}}')
    assert (
        cli.main(["rebuild", input_dir, output_dir, "--region", str(region_path)])
        == cli.SUCCEEDED
    )
    assert StoredRegistry.open(spark, output_dir).region == Region(
        "Capitale", (("75", "Paris"),)
    )
    assert collect_tuples(QUERIES["capacity_density"].run(spark, output_dir)) == [
        ("75", "Cure", 1.0, None, None, 1.0)
    ]


def test_nationwide_publish_excludes_departments_without_region(
    spark, input_dir, output_dir
):
    assert cli.main(["regions", input_dir, output_dir]) == cli.SUCCEEDED
    facilities_df = publish.load_regional_table(spark, output_dir, FACILITY_TABLE)
    assert collect_tuples(facilities_df, "reg_code", "departement") == [("76", "09")]
    assert re.search(
        r"PartitionFilters: \[[^]]*= 76",
        get_query_plan(facilities_df.filter("reg_code = '76'")),
    )
