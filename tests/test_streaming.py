"""Tests that each streaming job matches its batch result after a restart that replays a micro-batch."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from careatlas.operators import statistics
from careatlas.plans import publish, refresh
from careatlas.queries import sql_fragments as sql
from careatlas.registry import Curation, StoredRegistry
from careatlas.schemas import (
    ACTIVITIES,
    EQUIPMENT,
    FACILITY_UPDATE_SCHEMA,
    LANDED_FILE_SCHEMA,
)
from careatlas.sources.tables import read_input
from careatlas.streaming import care, deliveries, equipment, facilities
from careatlas.streaming.runtime import STATE_STORE_CONF, read_parquet_stream
from tests.support import (
    assert_same_table,
    build_curation,
    run_sql,
    make_equipment_differing_in_dates,
    session_conf,
)


@pytest.fixture
def feed(spark, awkward_dir, tmp_path, output_dir):
    """Return a runner that streams half of a table, deletes the last checkpoint commit, then restarts with the rest."""

    def run_with_restart(table_name, schema, start_query):
        table = pq.read_table(f"{awkward_dir}/{table_name}.parquet")
        shuffled_indices = random.Random(0).sample(
            range(table.num_rows), table.num_rows
        )
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()

        def stream_parts(*parts):
            for part in parts:
                pq.write_table(
                    table.take(shuffled_indices[part::4]), input_dir / f"{part}.parquet"
                )
            start_query(
                read_parquet_stream(spark, str(input_dir), schema, files_per_batch=1)
            ).awaitTermination()

        stream_parts(0, 1)
        (commits_dir,) = Path(output_dir).rglob("streams/*/progress/commits")
        for commit_file in ("1", ".1.crc"):
            (commits_dir / commit_file).unlink(missing_ok=True)
        stream_parts(2, 3)

    return run_with_restart


def test_equipment_is_appended_exactly_once(
    spark, awkward_dir, output_dir, feed, as_if_large
):
    registry = Curation.from_parquet(spark, awkward_dir)
    # Only the restarted run has historical data to identify the largest facilities and the most frequent labels.
    history_per_run = iter([None, registry.extract(EQUIPMENT)])
    feed(
        "raw_equipment",
        EQUIPMENT.schema,
        lambda stream_df: equipment.start_equipment_curation(
            stream_df, registry, output_dir, next(history_per_run)
        ),
    )
    assert_same_table(
        equipment.load_streamed_equipment(spark, output_dir).toArrow(),
        registry.equipment.toArrow(),
    )

    assert any(Path(output_dir).rglob("*.changelog")), "the state is not in RocksDB"
    assert not any(
        spark.conf.get(key, None) for key in STATE_STORE_CONF
    ), "the session's settings were left changed"


def test_published_statistics_include_streamed_equipment_until_next_build(
    spark, awkward_dir, output_dir, feed
):
    full_registry = Curation.from_parquet(spark, awkward_dir)
    without_equipment = full_registry.with_extract(
        EQUIPMENT, full_registry.extract(EQUIPMENT).limit(0)
    )
    published = publish.publish_registry(without_equipment, output_dir)
    feed(
        "raw_equipment",
        EQUIPMENT.schema,
        lambda df: equipment.start_equipment_curation(df, published, output_dir),
    )
    full_registry.departments = refresh.upsert_departments(
        read_input(spark, awkward_dir, "department_updates"), output_dir
    )

    stored_registry = StoredRegistry.open(spark, output_dir)
    for compute_stats in (
        statistics.department_overview,
        statistics.department_stats,
        statistics.capacity_density,
    ):
        assert_same_table(
            compute_stats(stored_registry).toArrow(),
            compute_stats(full_registry).toArrow(),
        )
    assert publish.publish_registry(without_equipment, output_dir).equipment.isEmpty()


def test_stream_without_history_spreads_skewed_facility_across_tasks(
    spark, tmp_path, output_dir, as_if_large
):
    make_equipment_differing_in_dates(spark, 4000).write.parquet(f"{tmp_path}/inbox")
    registry = build_curation(
        spark, facilities=[{"nofinesset": "310000001", "departement": "31"}]
    )
    with session_conf(spark, {"spark.sql.shuffle.partitions": "16"}):
        stream_df = read_parquet_stream(spark, f"{tmp_path}/inbox", EQUIPMENT.schema)
        equipment.start_equipment_curation(
            stream_df, registry, output_dir
        ).awaitTermination()
    rows_per_task = [
        pq.read_metadata(part).num_rows
        for part in Path(output_dir).rglob("departement=31/*.parquet")
    ]
    assert sum(rows_per_task) == 4000 and max(rows_per_task) < 4000 / 3


def test_stream_keeps_no_state_for_other_regions_and_does_not_broadcast_batches(
    spark, tmp_path, output_dir, capsys
):
    equipment_df = spark.range(1000).selectExpr(
        "string(id) AS nofinesset", "'Cure' AS libde"
    )
    EQUIPMENT.conform(equipment_df).write.parquet(f"{tmp_path}/inbox")
    facility_rows = [
        {"nofinesset": str(n), "departement": "31" if n < 10 else "75"}
        for n in range(1000)
    ]
    with session_conf(spark, {"spark.careatlas.smallTableBytes": "0"}):
        stream_df = read_parquet_stream(spark, f"{tmp_path}/inbox", EQUIPMENT.schema)
        query = equipment.start_equipment_curation(
            stream_df, build_curation(spark, facilities=facility_rows), output_dir
        )
        query.awaitTermination()
    assert equipment.load_streamed_equipment(spark, output_dir).count() == 10
    assert (
        sum(
            state.numRowsUpdated
            for batch in query.recentProgress
            for state in batch.stateOperators
        )
        == 10
    )
    query.explain()
    assert "SortMergeJoin" in capsys.readouterr().out


def test_care_statistics_do_not_double_count(
    spark, awkward_dir, output_dir, feed, as_if_large
):
    registry = Curation.from_parquet(spark, awkward_dir)
    history_per_run = iter([None, registry.extract(ACTIVITIES)])
    feed(
        "raw_activities",
        ACTIVITIES.schema,
        lambda stream_df: care.start_care_statistics(
            stream_df, registry, output_dir, next(history_per_run)
        ),
    )
    expected_sql = f"""{sql.CURATED_CTES}
        SELECT departement, groupe_activites, count(*) AS nb, count(DISTINCT nofinesset) AS nb_etablissements
        FROM activities GROUP BY 1, 2"""
    assert_same_table(
        care.load_care_statistics(spark, output_dir).toArrow(),
        run_sql(expected_sql, awkward_dir),
    )


def test_deliveries_are_aggregated_by_utc_day_regardless_of_session_time_zone(
    spark, awkward_dir, output_dir, feed
):
    manifest_df, landed_df = (
        read_input(spark, awkward_dir, name)
        for name in ("source_manifest", "landed_files")
    )
    with session_conf(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        feed(
            "landed_files",
            LANDED_FILE_SCHEMA,
            lambda stream_df: deliveries.start_delivery_audit(
                stream_df, manifest_df, output_dir
            ),
        )
    daily_totals = deliveries.load_delivery_audit(spark, output_dir).toArrow()
    assert_same_table(
        daily_totals,
        deliveries.aggregate_daily_deliveries(landed_df, manifest_df).toArrow(),
    )
    assert {day.day for day in daily_totals["landed_day"].to_pylist()} == {1, 2, 9}


@pytest.mark.parametrize("max_parts", [1, 2, 16])
def test_upserts_keep_latest_update_regardless_of_arrival_order(
    spark, awkward_dir, output_dir, feed, max_parts
):
    feed(
        "facility_updates",
        FACILITY_UPDATE_SCHEMA,
        lambda stream_df: facilities.start_facility_upserts(
            stream_df, output_dir, max_parts=max_parts
        ),
    )
    expected_df = facilities.build_latest_states(
        read_input(spark, awkward_dir, "facility_updates")
    )
    assert_same_table(
        facilities.load_facility_states(spark, output_dir).toArrow(),
        expected_df.toArrow(),
    )
