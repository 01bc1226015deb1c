"""Names, columns and types of the four raw extracts and the four published tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

FACILITY_ID = "nofinesset"


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""

    def __init__(self, input_name: str, columns: Sequence[str]) -> None:
        super().__init__(f"{input_name} lacks the column(s) {', '.join(columns)}")
        self.columns = columns


def require_columns(df: DataFrame, required: Iterable[str], input_name: str) -> None:
    """Raise ``MissingColumnsError`` listing every required column missing from ``df``."""
    present = set(df.columns)
    missing = [name for name in required if name not in present]
    if missing:
        raise MissingColumnsError(input_name, missing)


def text_schema(columns: Iterable[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in columns])


@dataclass(frozen=True)
class Source:
    """Definition of a raw extract. All columns are strings; only those in ``needed`` are required."""

    name: str
    columns: tuple[str, ...]
    needed: tuple[str, ...]
    separator: str = ";"

    @property
    def schema(self) -> StructType:
        return text_schema(self.columns)

    def conform(self, df: DataFrame) -> DataFrame:
        """Validate required columns and add missing optional ones as nulls. Extra columns are preserved."""
        require_columns(df, self.needed, f"the {self.name} extract")
        null_columns = {
            name: lit(None).cast("string")
            for name in self.columns
            if name not in df.columns
        }
        return df.withColumns(null_columns) if null_columns else df


# Facility columns shared by extracts and updates.
FACILITY_FIELDS = (
    "nofinesset",
    "nofinessej",
    "rs",
    "rslongue",
    "complrs",
    "compldistrib",
    "numvoie",
    "typvoie",
    "voie",
    "compvoie",
    "lieuditbp",
    "commune",
    "departement",
    "libdepartement",
    "libcategetab",
    "libcategagretab",
    "coordxet",
    "coordyet",
)

FACILITIES = Source(
    "facilities",
    columns=(*FACILITY_FIELDS, "siret", "datemaj"),
    needed=(
        "nofinesset",
        "departement",
        "commune",
        "libcategetab",
        "coordxet",
        "coordyet",
    ),
)
EQUIPMENT = Source(
    "equipment",
    columns=(
        "nofinesset",
        "nofinessej",
        "libde",
        "libta",
        "libclient",
        "capinstot",
        "dateautor",
        "datemaj",
    ),
    needed=("nofinesset", "libde"),
)
ACTIVITIES = Source(
    "activities",
    columns=(
        "nofinesset",
        "nofinessej",
        "rsej",
        "libactivite",
        "libmodalite",
        "libforme",
        "datemeo",
        "datefin",
    ),
    needed=("nofinesset", "libactivite"),
)
COMMUNES = Source(
    "communes",
    columns=(
        "code_insee",
        "nom_standard",
        "dep_code",
        "reg_code",
        "population",
        "latitude_centre",
        "longitude_centre",
    ),
    needed=("code_insee", "dep_code", "population", "latitude_centre"),
    separator=",",
)
SOURCES = (FACILITIES, EQUIPMENT, ACTIVITIES, COMMUNES)

FACILITY_UPDATE_SCHEMA = StructType(
    [
        StructField("update_id", LongType()),
        StructField("changed_at", TimestampType()),
        StructField("received_at", TimestampType()),
        StructField("closed", BooleanType()),
        *text_schema(FACILITY_FIELDS),
    ]
)
LANDED_FILE_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("sender_id", LongType()),
        StructField("source", StringType()),
        StructField("landed_at", TimestampType()),
        StructField("content", StringType()),
    ]
)

# All other curated columns are strings, to preserve leading zeros in codes.
_NUMERIC_TYPES = {
    "coordxet": DoubleType(),
    "coordyet": DoubleType(),
    "longitude": DoubleType(),
    "latitude": DoubleType(),
    "latitude_commune": DoubleType(),
    "longitude_commune": DoubleType(),
    "capinstot": DoubleType(),
    "population": LongType(),
}


@dataclass(frozen=True)
class Table:
    """Definition of a curated table. ``name`` is used for both export and publication."""

    name: str
    columns: tuple[str, ...]
    key: str = FACILITY_ID
    department_column: str = "departement"

    @property
    def schema(self) -> StructType:
        fields = [
            StructField(name, _NUMERIC_TYPES.get(name, StringType()))
            for name in self.columns
        ]
        return StructType(fields)


# Facility columns denormalized onto each equipment and activity row, in addition to the facility's IDs.
_SITE_COLUMNS = (
    "rs",
    "rslongue",
    "departement",
    "commune",
    "complrs",
    "compldistrib",
    "numvoie",
    "typvoie",
    "voie",
    "compvoie",
    "lieuditbp",
    "libdepartement",
    "libcategetab",
    "libcategagretab",
    "coordxet",
    "coordyet",
    "groupe",
    "code_insee",
    "longitude",
    "latitude",
    "nom_commune",
    "population",
    "latitude_commune",
    "longitude_commune",
)

FACILITY_TABLE = Table("etablissements", ("nofinesset", "nofinessej", *_SITE_COLUMNS))
EQUIPMENT_TABLE = Table(
    "equipements",
    (
        "nofinesset",
        "nofinessej_x",
        "libde",
        "libta",
        "libclient",
        "capinstot",
        "groupe_equipement",
        "nofinessej_y",
        *_SITE_COLUMNS,
    ),
)
ACTIVITY_TABLE = Table(
    "activites",
    (
        "nofinesset",
        "rsej",
        "libactivite",
        "libmodalite",
        "libforme",
        "datefin",
        "groupe_activites",
        "nofinessej",
        *_SITE_COLUMNS,
    ),
)
DEPARTMENT_TABLE = Table(
    "departements",
    ("code_dept", "nom_dept", "population", "region"),
    key="code_dept",
    department_column="code_dept",
)
EXPORTED_TABLES = (FACILITY_TABLE, EQUIPMENT_TABLE, ACTIVITY_TABLE)
PUBLISHED_TABLES = (*EXPORTED_TABLES, DEPARTMENT_TABLE)
