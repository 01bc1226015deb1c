"""SQL fragments for the DuckDB reference queries that the tests compare the Spark results against.

They use straightforward implementations where the Spark code is optimized: the region filter is applied last, child
tables are joined without pre-aggregation, and latitude is computed iteratively instead of by series expansion.
"""

from __future__ import annotations

from collections.abc import Iterable

from careatlas.functions.delimited import MISSING_TOKENS
from careatlas.regions import OCCITANIE
from careatlas.rules import (
    ACTIVITY_RULES,
    EQUIPMENT_RULES,
    FACILITY_RULES,
    OTHER_GROUP,
    RuleSet,
)
from careatlas.schemas import (
    ACTIVITY_TABLE,
    EQUIPMENT_TABLE,
    FACILITY_FIELDS,
    FACILITY_TABLE,
    SOURCES,
)


def quoted(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def values(texts: Iterable[str]) -> str:
    return ", ".join(map(quoted, texts))


def names(columns: Iterable[str]) -> str:
    return ", ".join(columns)


def nulls_first(columns: Iterable[str]) -> str:
    return names(f"{column} NULLS FIRST" for column in columns)


def zero_pad(text: str, width: int) -> str:
    sign = f"regexp_extract({text}, '^[+-]?')"
    return f"({sign} || repeat('0', {width} - length({text})) || regexp_replace({text}, '^[+-]', ''))"


def strip_whitespace(text: str) -> str:
    return rf"regexp_replace({text}, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')"


def parse_number(text: str) -> str:
    decimal_pattern = (
        r"^[ \t-\r]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t-\r]*$"
    )
    value = f"TRY_CAST(regexp_extract({text}, '{decimal_pattern}', 1) AS DOUBLE)"
    return f"(CASE WHEN isfinite({value}) THEN {value} END)"


def parse_integer(text: str) -> str:
    return f"(CASE WHEN {parse_number(text)} % 1 = 0 THEN TRY_CAST({parse_number(text)} AS BIGINT) END)"


def normalize_department(text: str) -> str:
    return f"left({zero_pad(strip_whitespace(text), 2)}, 2)"


def normalize_commune_number(text: str) -> str:
    return f"printf('%03d', {parse_integer(text)})"


def missing_to_null(text: str) -> str:
    return f"(CASE WHEN {text} NOT IN ({values(MISSING_TOKENS)}) THEN {text} END)"


def normalize_text(text: str) -> str:
    """Return a SQL expression that normalizes ``text`` to lowercase ASCII with collapsed whitespace.

    DuckDB has no NFKD normalization, so this only handles accents and the compatibility characters common in French.
    """
    printable = "".join(map(chr, range(0x21, 0x7F)))
    full_width = "".join(chr(ord(character) + 0xFEE0) for character in printable)
    compat_chars = (
        "\N{NO-BREAK SPACE}\N{NARROW NO-BREAK SPACE}\N{THIN SPACE}\N{EM SPACE}¹²³ºª"
        + full_width
    )
    text = (
        f"translate({text}, {quoted(compat_chars)}, {quoted('    123oa' + printable)})"
    )
    for character, replacement in {
        "ﬁ": "fi",
        "ﬂ": "fl",
        "ﬀ": "ff",
        "…": "...",
        "™": "TM",
        "½": "12",
        "№": "No",
    }.items():
        text = f"replace({text}, '{character}', '{replacement}')"
    ascii_text = rf"regexp_replace(strip_accents({text}), '[^\x00-\x7F]', '', 'g')"
    return rf"coalesce(lower(trim(regexp_replace({ascii_text}, '[ \t-\r\x1c-\x1f]+', ' ', 'g'), ' ')), '')"


def matching_groups(label: str, rules: RuleSet) -> str:
    text = normalize_text(label) if rules.fold else f"lower({label})"
    case_exprs = [
        f"CASE WHEN {' OR '.join(f'contains(t, {quoted(keyword)})' for keyword in keywords)} THEN {quoted(group)} END"
        for group, keywords in rules.ordered
    ]
    return f"list_filter(list_transform([{text}], lambda t: [{names(case_exprs)}])[1], lambda g: g IS NOT NULL)"


def classify_label(label: str, rules: RuleSet) -> str:
    return f"coalesce({matching_groups(label, rules)}[1], '{OTHER_GROUP}')"


def with_lon_lat(table: str) -> str:
    """Return a subquery that adds ``longitude`` and ``latitude`` to ``table``, using published Lambert-93 constants."""
    cone_constant = 0.7256077650532670
    scale = 11754255.426096
    pole_northing = 12655612.049876
    e = 0.0818191910428158
    next_latitude = f"2 * atan(q * pow((1 + {e}e0 * sin(phi)) / (1 - {e}e0 * sin(phi)), {e}e0 / 2)) - pi() / 2"
    return f"""(
        SELECT * EXCLUDE (dx, dy, q),
            3 + degrees(atan2(dx, dy) / {cone_constant}e0) AS longitude,
            degrees(list_reduce([q, q, q, q, q, q, q, q, q, q], lambda phi, step: {next_latitude})) AS latitude
        FROM (
            SELECT *,
                nullif({parse_number("coordxet")}, 0) - 700000 AS dx,
                {pole_northing}e0 - nullif({parse_number("coordyet")}, 0) AS dy,
                pow({scale}e0 / sqrt(dx * dx + dy * dy), 1 / {cone_constant}e0) AS q
            FROM {table}))"""


def distance_km(
    latitude: str, longitude: str, to_latitude: str, to_longitude: str
) -> str:
    return f"""(2 * 6371 * asin(sqrt(
        pow(sin(radians({to_latitude} - {latitude}) / 2), 2)
        + cos(radians({latitude})) * cos(radians({to_latitude}))
            * pow(sin(radians({to_longitude} - {longitude}) / 2), 2))))"""


PADDED_ID = zero_pad("nofinesset", 9)
IN_MAINLAND = "(latitude BETWEEN 41 AND 52 AND longitude BETWEEN -5 AND 10)"
REGION_CODES = values(OCCITANIE.codes)

STORED_EXTRACT = f"(SELECT DISTINCT {PADDED_ID} AS nofinesset, {names(FACILITY_FIELDS[1:])} FROM raw_facilities)"

LATEST_UPDATES = f"""(
    SELECT * FROM (SELECT * REPLACE ({PADDED_ID} AS nofinesset) FROM facility_updates)
    WHERE nofinesset IS NOT NULL AND changed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY nofinesset ORDER BY changed_at DESC, update_id DESC) = 1)"""

MERGED_EXTRACT = f"""(
    SELECT *, NULL::BIGINT AS update_id FROM {STORED_EXTRACT} ANTI JOIN {LATEST_UPDATES} USING (nofinesset)
    UNION ALL
    SELECT {names(FACILITY_FIELDS)}, update_id FROM {LATEST_UPDATES} WHERE closed IS NOT TRUE)"""


def build_curated_ctes(departments: str = REGION_CODES, **source_overrides: str) -> str:
    """Build a ``WITH`` clause for ``communes``, ``facilities``, ``equipment``, ``activities`` and ``departments``.

    Keyword arguments override raw tables, as in ``build_curated_ctes(facilities=MERGED_EXTRACT)``.
    """
    raw_tables = {
        source.name: f"raw_{source.name}" for source in SOURCES
    } | source_overrides
    department_rows = names(f"({values(row)})" for row in OCCITANIE.departments)
    return f"""
    WITH communes AS (
        SELECT {zero_pad("code_insee", 5)} AS code_insee, nom_standard AS nom_commune,
            {parse_integer("population")} AS population,
            {parse_number("latitude_centre")} AS latitude_commune, {parse_number("longitude_centre")} AS longitude_commune
        FROM {raw_tables["communes"]}
    ), distinct_facilities AS (
        SELECT DISTINCT {PADDED_ID} AS nofinesset, {names(FACILITY_FIELDS[1:])} FROM {raw_tables["facilities"]}
    ), cleaned_facilities AS (
        SELECT *, departement || commune AS code_insee, {classify_label("libcategetab", FACILITY_RULES)} AS groupe
        FROM (
            SELECT * REPLACE (
                {normalize_department("departement")} AS departement, {normalize_commune_number("commune")} AS commune,
                {parse_number("coordxet")} AS coordxet, {parse_number("coordyet")} AS coordyet)
            FROM {with_lon_lat("distinct_facilities")})
    ), facilities AS (
        SELECT {names(FACILITY_TABLE.columns)}
        FROM cleaned_facilities LEFT JOIN communes USING (code_insee)
        WHERE departement IN ({departments})
    ), distinct_equipment AS (
        SELECT {PADDED_ID} AS nofinesset, nofinessej AS nofinessej_x, libde, libta, libclient,
            {parse_number("capinstot")} AS capinstot, {classify_label("libde", EQUIPMENT_RULES)} AS groupe_equipement
        FROM (SELECT DISTINCT * FROM {raw_tables["equipment"]})
    ), equipment AS (
        SELECT {names(EQUIPMENT_TABLE.columns)}
        FROM distinct_equipment JOIN (SELECT *, nofinessej AS nofinessej_y FROM facilities) USING (nofinesset)
    ), distinct_activities AS (
        SELECT DISTINCT {PADDED_ID} AS nofinesset, rsej, libactivite, libmodalite, libforme, datefin,
            {classify_label("libactivite", ACTIVITY_RULES)} AS groupe_activites
        FROM {raw_tables["activities"]}
    ), activities AS (
        SELECT {names(ACTIVITY_TABLE.columns)} FROM distinct_activities JOIN facilities USING (nofinesset)
    ), departments AS (
        SELECT code_dept, nom_dept, population, {quoted(OCCITANIE.name)} AS region
        FROM (VALUES {department_rows}) AS listed (code_dept, nom_dept)
        LEFT JOIN (
            SELECT {zero_pad(strip_whitespace("dep_code"), 2)} AS code_dept,
                coalesce(sum({parse_integer("population")}), 0)::BIGINT AS population
            FROM {raw_tables["communes"]} GROUP BY 1
        ) USING (code_dept)
    )"""


CURATED_CTES = build_curated_ctes()
