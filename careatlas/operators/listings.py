"""Filtered, paginated listings.

Every listing has a total order, so consecutive pages neither overlap nor skip rows. Filter arguments that
are ``None`` or empty are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
)

from careatlas.functions.codes import DEPARTMENT_WIDTH
from careatlas.functions.geo import has_coordinates
from careatlas.functions.text import contains_pattern
from careatlas.operators.paging import DEFAULT_PAGE_ROWS, MAX_PAGE_ROWS, fill_pages
from careatlas.registry import Registry
from careatlas.sources.tables import create_literal_table

FACILITY_LISTING_COLUMNS = (
    "nofinesset",
    "nofinessej",
    "rs",
    "rslongue",
    "departement",
    "commune",
    "code_insee",
    "libcategetab",
    "libcategagretab",
    "numvoie",
    "typvoie",
    "voie",
    "compvoie",
    "complrs",
    "compldistrib",
    "lieuditbp",
    "longitude",
    "latitude",
    "nom_commune",
    "population",
    "groupe",
)
FACILITY_SUMMARY_COLUMNS = (
    "nofinesset",
    "nofinessej",
    "rs",
    "rslongue",
    "departement",
    "libdepartement",
    "commune",
    "code_insee",
    "libcategetab",
    "libcategagretab",
    "latitude",
    "longitude",
    "nom_commune",
    "population",
)
EQUIPMENT_LISTING_COLUMNS = (
    "nofinesset",
    "nofinessej",
    "libde",
    "libta",
    "libclient",
    "capinstot",
    "groupe_equipement",
    "departement",
    "latitude",
    "longitude",
)
ACTIVITY_LISTING_COLUMNS = (
    "nofinesset",
    "nofinessej",
    "rsej",
    "libactivite",
    "libmodalite",
    "libforme",
    "datefin",
    "groupe_activites",
    "departement",
    "latitude",
    "longitude",
)

# Up to this offset, pagination takes the top N rows of each partition and merges them in a single task.
MAX_SHALLOW_OFFSET = 10_000


@dataclass(frozen=True)
class Page:
    """Pagination parameters: skip ``offset`` rows and return the next ``limit``."""

    limit: int = DEFAULT_PAGE_ROWS
    offset: int = 0

    def __post_init__(self) -> None:
        if not 1 <= self.limit <= MAX_PAGE_ROWS:
            raise ValueError(
                f"limit must be from 1 to {MAX_PAGE_ROWS}, not {self.limit}"
            )
        if self.offset < 0:
            raise ValueError(f"offset must not be negative, but is {self.offset}")


FIRST_PAGE = Page()


def paginate(df: DataFrame, sort_keys: Sequence[str], page: Page) -> DataFrame:
    """Return one page of ``df``, sorted by ``sort_keys`` then all other columns, with each row's ``position``."""
    order_by = [*sort_keys, *(name for name in df.columns if name not in sort_keys)]
    if page.offset > MAX_SHALLOW_OFFSET:
        return _paginate_deep_offset(df, order_by, page)
    page_df = df.orderBy(*order_by).offset(page.offset).limit(page.limit)
    entries = page_df.agg(sort_array(collect_list(struct(*order_by))).alias("entries"))
    position = (col("pos").cast("long") + page.offset + 1).alias("position")
    return entries.select(posexplode("entries")).select(
        position, *[f"col.{name}" for name in df.columns]
    )


def _paginate_deep_offset(
    df: DataFrame, order_by: Sequence[str], page: Page
) -> DataFrame:
    schema = "selection boolean, page_offset long, page_limit int"
    page_request = create_literal_table(
        df.sparkSession, [(True, page.offset, page.limit)], schema
    )
    pages = fill_pages(
        page_request,
        df,
        order_by,
        order_by[:1],
        lambda keys: keys.withColumn("selection", lit(True)),
    )
    return pages.select(inline("entries")).select("position", *df.columns)


def filter_equal(df: DataFrame, **filters: str | None) -> DataFrame:
    """Apply case-sensitive equality filters. A ``departement`` value is zero-padded before comparison."""
    for name, value in filters.items():
        if value:
            df = df.filter(
                col(name)
                == (value.zfill(DEPARTMENT_WIDTH) if name == "departement" else value)
            )
    return df


def filter_like(df: DataFrame, column: str, pattern: str | None) -> DataFrame:
    """Keep rows whose ``column`` contains ``pattern``, if one is given; see ``contains_pattern``."""
    return df.filter(contains_pattern(column, lit(pattern))) if pattern else df


def select_equipment_columns(equipment: DataFrame) -> DataFrame:
    """Select the equipment listing columns; ``nofinessej`` is the service's own legal entity."""
    return equipment.withColumnRenamed("nofinessej_x", "nofinessej").select(
        *EQUIPMENT_LISTING_COLUMNS
    )


def list_facilities(
    registry: Registry,
    departement: str | None = None,
    commune: str | None = None,
    groupe: str | None = None,
    page: Page = FIRST_PAGE,
) -> DataFrame:
    """List facilities, filtered by department, commune name and group."""
    groups = registry.settings.facility_rules.groups
    if groupe and groupe not in groups:
        raise ValueError(
            f"unknown facility group {groupe!r}; the groups are {', '.join(groups)}"
        )
    df = filter_equal(
        registry.facilities, departement=departement, nom_commune=commune, groupe=groupe
    )
    return paginate(df.select(*FACILITY_LISTING_COLUMNS), ["departement"], page)


def search_facilities(
    registry: Registry,
    departement: str | None = None,
    categorie: str | None = None,
    avec_coordonnees: bool | None = None,
    page: Page = FIRST_PAGE,
) -> DataFrame:
    """Search facilities by department, partial category label and presence of coordinates."""
    df = filter_like(
        filter_equal(registry.facilities, departement=departement),
        "libcategetab",
        categorie,
    )
    if avec_coordonnees is not None:
        df = df.filter(has_coordinates() == avec_coordonnees)
    return paginate(df.select(*FACILITY_SUMMARY_COLUMNS), ["departement"], page)


def list_equipment(
    registry: Registry,
    departement: str | None = None,
    groupe: str | None = None,
    page: Page = FIRST_PAGE,
) -> DataFrame:
    """List equipment, filtered by department and equipment group."""
    df = filter_equal(
        registry.equipment_of(groupe) if groupe else registry.equipment,
        departement=departement,
    )
    return paginate(select_equipment_columns(df), ["departement"], page)


def list_activities(
    registry: Registry,
    departement: str | None = None,
    groupe: str | None = None,
    page: Page = FIRST_PAGE,
) -> DataFrame:
    """List care activities, filtered by department and activity group."""
    df = filter_equal(
        registry.activities, departement=departement, groupe_activites=groupe
    )
    return paginate(df.select(*ACTIVITY_LISTING_COLUMNS), ["departement"], page)


def list_departments(registry: Registry) -> DataFrame:
    """List the region's departments, sorted by code."""
    return registry.departments.orderBy("code_dept")
