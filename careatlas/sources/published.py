"""The Parquet layout of published tables.

A publication is a directory with one subdirectory per table. Incremental updates received between builds are stored
alongside the tables and are superseded together with the publication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from careatlas.schemas import DEPARTMENT_TABLE, EQUIPMENT_TABLE, FACILITY_ID, Table
from careatlas.sources.storage import StoragePath, VersionedFolder

CORRECTED_DEPARTMENTS_SUBDIR = "departments"
EQUIPMENT_STREAM_SUBDIR = "streams/equipment"
STREAM_TABLE_SUBDIR = "table"


def write_published(
    df: DataFrame, table_dir: StoragePath, partition_column: str = "departement"
) -> None:
    """Write a table partitioned by territory, with each file sorted by facility ID.

    Territory filters benefit from partition pruning, and lookups by ID skip most row groups. The data
    is not repartitioned by territory, since that column may be heavily skewed.
    """
    if partition_column not in df.columns:
        df.write.parquet(table_dir.path)
        return
    sorted_df = df.sortWithinPartitions(partition_column, FACILITY_ID)
    sorted_df.write.partitionBy(partition_column).parquet(
        table_dir.path, compression="zstd"
    )
    if not table_dir.folder_names():
        # An empty partitioned write produces no data files, so add an empty one to preserve the schema.
        df.limit(0).write.mode("append").parquet(table_dir.path)


def read_published(table_dir: StoragePath, schema: StructType) -> DataFrame:
    """Read a table with an explicit schema. Partition type inference would turn department 09 into the integer 9."""
    return (
        table_dir.spark.read.schema(schema)
        .parquet(table_dir.path)
        .select(*schema.names)
    )


def read_with_amendments(publication: StoragePath, table: Table) -> DataFrame:
    """Read a table, including the latest department corrections or the committed equipment micro-batches."""
    base_df = read_published(publication / table.name, table.schema)
    if table == DEPARTMENT_TABLE:
        corrections = VersionedFolder(
            publication.spark, (publication / CORRECTED_DEPARTMENTS_SUBDIR).path
        )
        latest_version = next(corrections.versions(), None)
        return (
            base_df
            if latest_version is None
            else read_published(latest_version, table.schema)
        )
    stream_dir = publication / EQUIPMENT_STREAM_SUBDIR / STREAM_TABLE_SUBDIR
    if table == EQUIPMENT_TABLE and stream_dir.exists():
        return base_df.union(read_published(stream_dir, table.schema))
    return base_df


def get_stored_columns(table_dir: StoragePath) -> list[str]:
    """Return the columns actually stored for a table. ``read_published`` fills any others with nulls."""
    return table_dir.spark.read.parquet(table_dir.path).columns
