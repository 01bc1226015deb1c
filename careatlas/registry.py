"""The registry of curated tables used by listings, statistics and checks.

``Curation`` derives the tables lazily from raw extracts, and ``StoredRegistry`` reads the published
tables. Both produce the same query results.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from functools import cache, cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, col, count, count_if, lit

from careatlas.functions.codes import pad_id
from careatlas.operators import curation
from careatlas.operators.cleaning import classify_common_labels, with_group
from careatlas.operators.relational import union_all
from careatlas.operators.skew import (
    HotKeys,
    broadcast_if_small,
    is_small,
    apply_bloom_filter,
    salted_join,
)
from careatlas.regions import Region
from careatlas.schemas import (
    ACTIVITIES,
    ACTIVITY_TABLE,
    COMMUNES,
    DEPARTMENT_TABLE,
    EQUIPMENT,
    EQUIPMENT_TABLE,
    FACILITIES,
    FACILITY_ID,
    FACILITY_TABLE,
    Source,
    Table,
)
from careatlas.session import materialized
from careatlas.settings import DEFAULT_SETTINGS, Settings
from careatlas.sources.delimited import read_delimited
from careatlas.sources.published import read_with_amendments, read_published
from careatlas.sources.storage import StoragePath, VersionedFolder
from careatlas.sources.tables import read_input

MAX_FILTER_IDS = 100


class Registry(ABC):
    """Base class exposing the four curated tables of one region and facility-level aggregates."""

    facilities: DataFrame
    equipment: DataFrame
    activities: DataFrame
    departments: DataFrame

    def __init__(self, spark: SparkSession, settings: Settings) -> None:
        self.spark = spark
        self.settings = settings

    @cached_property
    def region(self) -> Region:
        return self.settings.region

    def table(self, table: Table) -> DataFrame:
        attributes = {
            FACILITY_TABLE: "facilities",
            EQUIPMENT_TABLE: "equipment",
            ACTIVITY_TABLE: "activities",
            DEPARTMENT_TABLE: "departments",
        }
        return getattr(self, attributes[table])

    def equipment_of(self, group: str) -> DataFrame:
        """Return the equipment rows in the given equipment group."""
        return self.equipment.filter(col("groupe_equipement") == group)

    @abstractmethod
    def facility_flags(self) -> DataFrame:
        """Return the facility rows with ``has_equipment`` and ``has_care`` flags."""

    @abstractmethod
    def facility_totals(self) -> DataFrame:
        """Return facility columns with the additive measures ``n_rows``, ``n_equip``, ``capacity`` and ``n_activ``.

        The measures cover the facility, equipment and activity rows with those column values. There is no join
        fan-out between the two child tables, so they can be summed by any facility column without double counting.
        """

    @abstractmethod
    def entry_counts(self, table: Table, fields: Sequence[str]) -> DataFrame:
        """Count a child table's rows as ``nb``, grouped by facility id and the given ``fields`` of the child itself."""

    @abstractmethod
    def restricted_to(self, ids_df: DataFrame) -> Registry:
        """Return the registry filtered to the facilities in the ``nofinesset`` column of ``ids_df``."""


class Curation(Registry):
    """A registry derived from raw extracts. Each extract is read only when a query needs it."""

    def __init__(
        self,
        spark: SparkSession,
        read: Callable[[Source], DataFrame],
        settings: Settings = DEFAULT_SETTINGS,
    ) -> None:
        super().__init__(spark, settings)
        self._read = cache(read)
        # Hot keys and common labels are sampled from the full extracts, even for a filtered registry.
        self._whole_extract = self.extract
        self._hot_ids = cache(
            lambda source: curation.find_hot_facility_ids(self.extract(source))
        )

    @classmethod
    def from_parquet(
        cls, spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
    ) -> Curation:
        """Create a registry from ``raw_facilities.parquet``, ``raw_equipment.parquet``, etc. in ``data_dir``."""
        return cls(
            spark,
            lambda source: read_input(spark, data_dir, f"raw_{source.name}"),
            settings,
        )

    @classmethod
    def from_delimited(
        cls,
        spark: SparkSession,
        paths: Mapping[Source, str],
        settings: Settings = DEFAULT_SETTINGS,
    ) -> Curation:
        """Create a registry from delimited files with a header row; see ``sources.delimited``."""
        return cls(
            spark,
            lambda source: read_delimited(spark, paths[source], source.separator),
            settings,
        )

    def extract(self, source: Source) -> DataFrame:
        """Read one raw extract. Raises ``FileNotFoundError`` or ``MissingColumnsError`` if it is unusable."""
        try:
            return source.conform(self._read(source))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            path = error.getMessageParameters()["path"]
            raise FileNotFoundError(
                f"there is no {source.name} extract at {path}"
            ) from error

    def with_extract(self, source: Source, df: DataFrame) -> Curation:
        """Return a copy of this registry with the ``source`` extract replaced by ``df``."""
        return Curation(
            self.spark, lambda s: df if s == source else self.extract(s), self.settings
        )

    def with_stored_facilities(self, stored_df: DataFrame) -> Curation:
        """Return a copy of this registry that uses a stored facility table instead of recomputing it."""
        registry = Curation(self.spark, self.extract, self.settings)
        registry._whole_extract, registry._hot_ids = self._whole_extract, self._hot_ids
        registry.facilities, registry._facility_ids = stored_df, stored_df.select(
            FACILITY_ID
        )
        return registry

    @cached_property
    def communes(self) -> DataFrame:
        return curation.curate_communes(self.extract(COMMUNES))

    @cached_property
    def facilities(self) -> DataFrame:
        return curation.curate_facilities(
            self.extract(FACILITIES), self.communes, self.settings
        )

    @cached_property
    def equipment(self) -> DataFrame:
        return self._curated_equipment(self.extract(EQUIPMENT))

    def equipment_of(self, group: str) -> DataFrame:
        # Filter out the other groups before the shuffle.
        classified = with_group(
            self.extract(EQUIPMENT), self.settings.equipment_rules, self._service_labels
        )
        return self._curated_equipment(
            classified.filter(col("groupe_equipement") == group).drop(
                "groupe_equipement"
            )
        )

    @cached_property
    def _parents(self) -> DataFrame:
        # Only a stored facility table has a known size. Without a join hint, Spark would overestimate a derived one
        # and broadcast the larger child table instead.
        return (
            broadcast(self.facilities)
            if is_small(self.facilities)
            else self.facilities.hint("shuffle_hash")
        )

    def _parents_of(self, child_df: DataFrame) -> DataFrame:
        """Return ``_parents``, Bloom-filtered before the shuffle to drop most facilities not in ``child_df``."""
        if (
            self._facility_ids is None
            or is_small(child_df)
            or is_small(self.facilities)
        ):
            return self._parents
        ids_df = child_df.select(pad_id(FACILITY_ID).alias("id"))
        return apply_bloom_filter(self.facilities, col(FACILITY_ID), ids_df).hint(
            "shuffle_hash"
        )

    def _thinned(self, child_df: DataFrame) -> DataFrame:
        """Bloom-filter ``child_df`` before the shuffle to drop most out-of-region and orphan rows."""
        if self._facility_ids is None or is_small(child_df):
            return child_df
        return apply_bloom_filter(child_df, pad_id(FACILITY_ID), self._facility_ids)

    @cached_property
    def _facility_ids(self) -> DataFrame | None:
        """The facility ids used to prefilter child rows, or ``None`` if the extracts are already filtered."""
        return curation.filter_by_region(self.extract(FACILITIES), self.region).select(
            pad_id(FACILITY_ID).alias("id")
        )

    @cached_property
    def _service_labels(self) -> DataFrame:
        return classify_common_labels(
            self._whole_extract(EQUIPMENT), self.settings.equipment_rules
        )

    def _curated_equipment(self, raw_equipment: DataFrame) -> DataFrame:
        df = self._thinned(raw_equipment)
        rules = self.settings.equipment_rules
        return curation.curate_equipment(
            df, self._parents, self._hot_ids(EQUIPMENT), rules, self._service_labels
        )

    @cached_property
    def activities(self) -> DataFrame:
        # Prefilter the facilities too: few have care activities, and their rows are much wider than activity rows.
        df = self.extract(ACTIVITIES)
        rules = self.settings.activity_rules
        hot_ids = self._hot_ids(ACTIVITIES)
        return curation.curate_activities(
            self._thinned(df), self._parents_of(df), hot_ids, rules
        )

    @cached_property
    def departments(self) -> DataFrame:
        try:
            raw_communes = self.extract(COMMUNES)
        except FileNotFoundError:
            raw_communes = None
        return curation.build_departments(
            self.spark, raw_communes, self.settings.region
        )

    def facility_flags(self) -> DataFrame:
        # Duplicates do not affect the flags, so only the id column of the two large extracts is read.
        flags = _aggregate_flags_per_id(
            self.extract(EQUIPMENT), self.extract(ACTIVITIES)
        )
        return _join_to_facilities(self.facilities, flags, self._hot_ids(FACILITIES))

    def facility_totals(self) -> DataFrame:
        # Pre-aggregate both child tables to one row per id, so a facility with many child rows cannot skew the join.
        totals = _aggregate_totals_per_id(
            self._distinct_children(EQUIPMENT_TABLE),
            self._distinct_children(ACTIVITY_TABLE),
        )
        return _join_to_facilities(
            self.facilities, totals, self._hot_ids(FACILITIES)
        ).withColumn("n_rows", lit(1))

    def _distinct_children(self, table: Table) -> DataFrame:
        if table == EQUIPMENT_TABLE:
            return curation.deduplicate_equipment(
                self._thinned(self.extract(EQUIPMENT))
            )
        return curation.deduplicate_activities(self._thinned(self.extract(ACTIVITIES)))

    def entry_counts(self, table: Table, fields: Sequence[str]) -> DataFrame:
        # Count child rows before classifying them, and multiply by the facility row count to avoid a row-level join.
        rules = (
            self.settings.equipment_rules
            if table == EQUIPMENT_TABLE
            else self.settings.activity_rules
        )
        grouping_columns = dict.fromkeys(
            rules.label_column if name == rules.group_column else name
            for name in fields
        )
        child_counts = (
            self._distinct_children(table)
            .groupBy(FACILITY_ID, *grouping_columns)
            .count()
        )
        facility_counts = self.facilities.groupBy(FACILITY_ID).agg(
            count("*").alias("copies")
        )
        classified = with_group(
            child_counts.join(broadcast_if_small(facility_counts), FACILITY_ID), rules
        )
        return classified.selectExpr(FACILITY_ID, *fields, "count * copies AS nb")

    def restricted_to(self, ids_df: DataFrame) -> Curation:
        def filter_extract(source: Source, keys_df: DataFrame) -> DataFrame:
            df = self.extract(source)
            return (
                df
                if source == COMMUNES
                else _filter_by_ids(df, keys_df, self._hot_ids(source))
            )

        # Materialize the matching facilities so they and the ids are computed once, then filter the child rows by them.
        facilities = materialized(
            curation.curate_facilities(
                filter_extract(FACILITIES, ids_df), self.communes, self.settings
            )
        )
        subset = Curation(
            self.spark, lambda source: filter_extract(source, facilities), self.settings
        )
        subset._whole_extract, subset._hot_ids = self._whole_extract, self._hot_ids
        subset.facilities, subset._facility_ids = facilities, None
        return subset


class StoredRegistry(Registry):
    """A registry backed by existing curated tables."""

    def __init__(
        self,
        spark: SparkSession,
        read: Callable[[Table], DataFrame],
        settings: Settings = DEFAULT_SETTINGS,
    ) -> None:
        super().__init__(spark, settings)
        self._read = self._read_as_built = read

    @classmethod
    def open(
        cls, spark: SparkSession, output_dir: str, settings: Settings = DEFAULT_SETTINGS
    ) -> StoredRegistry:
        """Open the current published version. It stays readable after a newer version replaces it."""
        return cls.of_version(
            VersionedFolder(spark, registry_dir(output_dir)).current(), settings
        )

    @classmethod
    def of_version(
        cls, version: StoragePath, settings: Settings = DEFAULT_SETTINGS
    ) -> StoredRegistry:
        """Open a published version, including the department corrections and equipment rows added since."""
        registry = cls(
            version.spark, lambda table: read_with_amendments(version, table), settings
        )
        registry._read_as_built = lambda table: read_published(
            version / table.name, table.schema
        )
        return registry

    @cached_property
    def facilities(self) -> DataFrame:
        return self._read(FACILITY_TABLE)

    @cached_property
    def equipment(self) -> DataFrame:
        return self._read(EQUIPMENT_TABLE)

    @cached_property
    def activities(self) -> DataFrame:
        return self._read(ACTIVITY_TABLE)

    @cached_property
    def departments(self) -> DataFrame:
        return self._read(DEPARTMENT_TABLE)

    @cached_property
    def region(self) -> Region:
        """The region that the tables were built for, inferred by collecting the small department table."""
        rows = sorted(self._read_as_built(DEPARTMENT_TABLE).collect())
        return Region(
            rows[0].region, tuple((row.code_dept, row.nom_dept) for row in rows)
        )

    def facility_flags(self) -> DataFrame:
        # Every facility row has its own copy of the child rows, so the department can be part of the join key.
        # This lets a department filter be pushed down to the child table scans.
        flags = _aggregate_flags_per_id(self.equipment, self.activities, "departement")
        return _join_to_facilities(
            self.facilities,
            flags,
            curation.find_hot_facility_ids(self.facilities),
            "departement",
        )

    def facility_totals(self) -> DataFrame:
        # The stored child tables are denormalized with the facility columns, so no join is needed.
        equipment = self.equipment.withColumnsRenamed(
            {"nofinessej_y": "nofinessej", "capinstot": "capacity"}
        )
        tables = {
            "n_rows": self.facilities,
            "n_equip": equipment,
            "n_activ": self.activities,
        }
        combined_df = union_all(
            table.withColumn(count_column, lit(1))
            for count_column, table in tables.items()
        )
        return combined_df.select(*FACILITY_TABLE.columns, "capacity", *tables).fillna(
            dict.fromkeys(tables, 0)
        )

    def entry_counts(self, table: Table, fields: Sequence[str]) -> DataFrame:
        return (
            self.table(table).groupBy(FACILITY_ID, *fields).agg(count("*").alias("nb"))
        )

    def restricted_to(self, ids_df: DataFrame) -> StoredRegistry:
        # A short id list is pushed down to the scan as an IN filter, which skips row groups that cannot match.
        collected_ids = [
            row[0] for row in _distinct_ids(ids_df).take(MAX_FILTER_IDS + 1)
        ]

        def read_filtered(table: Table) -> DataFrame:
            df = self.table(table)
            if table == DEPARTMENT_TABLE:
                return df
            if len(collected_ids) <= MAX_FILTER_IDS:
                return df.filter(col(FACILITY_ID).isin(collected_ids))
            return _filter_by_ids(df, ids_df, curation.find_hot_facility_ids(df))

        return StoredRegistry(self.spark, read_filtered, self.settings)


def registry_dir(output_dir: str) -> str:
    return f"{output_dir}/registry"


def amendments_dir(spark: SparkSession, output_dir: str) -> str:
    """Return the directory for corrections and streamed rows: the current version, or ``output_dir`` if none exists."""
    version = next(VersionedFolder(spark, registry_dir(output_dir)).versions(), None)
    return output_dir if version is None else version.path


def open_registry(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> Registry:
    """Open the registry published in ``data_dir``, or derive one from the raw tables there if none is published."""
    if StoragePath(spark, registry_dir(data_dir)).exists():
        return StoredRegistry.open(spark, data_dir, settings)
    return Curation.from_parquet(spark, data_dir, settings)


def _distinct_ids(ids_df: DataFrame) -> DataFrame:
    return (
        ids_df.filter(col(FACILITY_ID).isNotNull())
        .select(pad_id(FACILITY_ID).alias("_id"))
        .distinct()
    )


def _filter_by_ids(df: DataFrame, ids_df: DataFrame, hot_ids: HotKeys) -> DataFrame:
    """Semi-join ``df`` to ``ids_df`` on the zero-padded facility id, leaving the matching rows unchanged."""
    keyed_df = df.withColumn("_id", pad_id(FACILITY_ID))
    return salted_join(
        keyed_df, _distinct_ids(ids_df), "_id", "left_semi", hot_ids
    ).drop("_id")


def _aggregate_flags_per_id(
    equipment: DataFrame, activities: DataFrame, *keys: str
) -> DataFrame:
    facility_id = pad_id(FACILITY_ID).alias(FACILITY_ID)
    child_df = equipment.select(
        facility_id, *keys, lit(True).alias("is_equipment")
    ).union(activities.select(facility_id, *keys, lit(False)))
    return child_df.groupBy(FACILITY_ID, *keys).agg(
        bool_or("is_equipment").alias("has_equipment"),
        bool_or(~col("is_equipment")).alias("has_care"),
    )


def _aggregate_totals_per_id(equipment: DataFrame, activities: DataFrame) -> DataFrame:
    child_df = union_all(
        [
            equipment.select(FACILITY_ID, lit(True).alias("is_equipment"), "capinstot"),
            activities.select(FACILITY_ID, lit(False).alias("is_equipment")),
        ]
    )
    return child_df.groupBy(FACILITY_ID).agg(
        count_if("is_equipment").alias("n_equip"),
        F.sum("capinstot").alias("capacity"),
        count_if(~col("is_equipment")).alias("n_activ"),
    )


def _join_to_facilities(
    facilities: DataFrame, summary_df: DataFrame, hot_ids: HotKeys, *keys: str
) -> DataFrame:
    """Left-join a per-id summary to the facilities. Unmatched facilities get zero counts, false flags and null sums."""
    joined = salted_join(facilities, summary_df, [FACILITY_ID, *keys], "left", hot_ids)
    defaults = {"n_equip": 0, "n_activ": 0, "has_equipment": False, "has_care": False}
    return joined.fillna(
        {name: value for name, value in defaults.items() if name in summary_df.columns}
    )
