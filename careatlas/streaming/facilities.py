"""Streaming upserts that maintain each facility's latest state despite late and redelivered updates.

The table is merge-on-read: each micro-batch writes a delta of its own facilities, and readers take the latest row
per id. Periodic compaction into a full snapshot bounds the number of deltas to merge. Because the latest row is
selected regardless of which part contains it, the job needs no streaming state and batch writes are idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from careatlas.operators.changes import UPDATE_VERSION_COLUMNS, get_latest_updates
from careatlas.operators.cleaning import with_commune_key, with_group
from careatlas.operators.relational import get_latest_per_key
from careatlas.rules import FACILITY_RULES, RuleSet
from careatlas.schemas import FACILITY_ID
from careatlas.sources.storage import VersionedFolder
from careatlas.streaming import runtime

STATE_COLUMNS = (
    "nofinesset",
    "update_id",
    "changed_at",
    "closed",
    "rs",
    "departement",
    "code_insee",
    "groupe",
)

# Each version holds either a full snapshot or the delta from one micro-batch.
_WHOLE, _CHANGES = "whole", "changes"


def _job_dir(output_dir: str) -> str:
    return f"{output_dir}/streams/facility_states"


def _get_state_table(
    spark: SparkSession, output_dir: str, keep: int | None = None
) -> VersionedFolder:
    return VersionedFolder(spark, runtime.table_dir(_job_dir(output_dir)), keep)


def _list_active_parts(table: VersionedFolder) -> list[str]:
    """Return the paths of the latest snapshot, if any, and all deltas written since."""
    part_paths = []
    for version in table.versions():
        if (version / _WHOLE).exists():
            return [*part_paths, (version / _WHOLE).path]
        part_paths.append((version / _CHANGES).path)
    return part_paths


def build_latest_states(
    updates: DataFrame, rules: RuleSet = FACILITY_RULES
) -> DataFrame:
    """Return the latest update for each facility, with normalized codes and its group."""
    return with_group(with_commune_key(get_latest_updates(updates)), rules).select(
        *STATE_COLUMNS
    )


def _upsert(states: DataFrame, table: VersionedFolder, max_parts: int) -> None:
    """Upsert ``states`` into the table, compacting it if it would exceed ``max_parts`` parts."""
    part_paths = _list_active_parts(table)
    with table.new_version() as version:
        if len(part_paths) < max_parts:
            states.write.parquet((version / _CHANGES).path)
        else:
            all_states = states.unionByName(
                states.sparkSession.read.parquet(*part_paths)
            )
            get_latest_per_key(
                all_states, FACILITY_ID, UPDATE_VERSION_COLUMNS
            ).write.parquet((version / _WHOLE).path)


def start_facility_upserts(
    updates: DataFrame,
    output_dir: str,
    rules: RuleSet = FACILITY_RULES,
    max_parts: int = 16,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts each micro-batch. Closures are soft deletes that a later update can reverse."""
    # Retain the parts from before the last compaction as well, since in-flight readers may still need them.
    table = _get_state_table(updates.sparkSession, output_dir, keep=2 * max_parts)

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        _upsert(build_latest_states(batch_df, rules), table, max_parts)

    writer = updates.writeStream.foreachBatch(upsert_batch)
    return runtime.start(updates.sparkSession, writer, _job_dir(output_dir), interval)


def load_facility_states(spark: SparkSession, output_dir: str) -> DataFrame:
    """Load one row per facility, as of the last completed micro-batch."""
    part_paths = _list_active_parts(_get_state_table(spark, output_dir))
    if not part_paths:
        raise FileNotFoundError(
            f"no batch of facility updates has been stored under {output_dir}"
        )
    return get_latest_per_key(
        spark.read.parquet(*part_paths), FACILITY_ID, UPDATE_VERSION_COLUMNS
    )
