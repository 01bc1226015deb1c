"""Synthetic input tables sampled from small pools of edge-case values."""

from __future__ import annotations

import random
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from careatlas.schemas import (
    ACTIVITIES,
    COMMUNES,
    EQUIPMENT,
    FACILITIES,
    FACILITY_FIELDS,
)

HOT_ID = "310000001"

IDS = [
    None,
    "",
    "-5",
    " 31000002",
    "2A0000005",
    "12345678901",
    HOT_ID,
    "90000010",
    "090000010",
] + [f"3400000{n:02d}" for n in range(45)]
TEXTS = [
    None,
    "",
    " ",
    "N/A",
    "NULL",
    "Les Pins",
    " LES  PINS\t",
    "Les Pïns",
    'a "b"; c, d',
    "two\nlines",
    "a\r\nb",
    "a\rb",
    "back\\slash\\",
    '"',
    "#1",
    "ﬁn d’été",
    "\N{NO-BREAK SPACE}x",
    "\N{GRINNING FACE}",
    "Ｚ",
]
DEPARTMENTS = [
    None,
    "",
    "+",
    "9",
    "09",
    " 31",
    "31",
    "31",
    "31\t",
    "310",
    "031",
    "34",
    "34",
    "2A",
    "971",
    "75",
]
COMMUNE_NUMBERS = [
    None,
    "n/c",
    "12.5",
    "-1",
    "31001",
    "1",
    "001",
    "1.0",
    " 2 ",
    "2e0",
    "3",
    "4",
    "5",
    "6",
    "7",
]
COMMUNE_KEYS = [
    None,
    "9001",
    "09002",
    "31001",
    "31002",
    "31003",
    "34001",
    "34002",
    "75001",
    "3131001",
    " 3100",
]
FORMER_COMMUNE_KEYS = [
    f"{department}00{n}" for department in ("9", "31", "34") for n in range(4, 8)
]
NUMBERS = [
    None,
    "",
    "n/c",
    "1,5",
    "NaN",
    "inf",
    "1d",
    "1e999",
    "0",
    "-3",
    "+8",
    " 12.0 ",
    ".5",
    "1e2",
    "950",
]
DATES = [
    None,
    "",
    "2025-12-31",
    "2026-01-01",
    "2026-12-31",
    "2027-01-01",
    "2026-02-30",
    "2027-1-5",
    "0000-01-01",
    "0001-01-01",
    "2026-03-01\n",
    "05/01/2027",
]
TIMESTAMPS = [
    datetime(2025, 3, day, hour, tzinfo=UTC) for day in (1, 2, 9) for hour in (0, 23)
]
SOURCE_NAMES = ["facilities", "equipment", "activities", "communes", "other"]
FILE_CONTENTS = [
    "",
    "\n",
    "\N{BYTE ORDER MARK}",
    "nofinesset;libde",
    "nofinesset;libde\r\n1;é\r\n",
    'a\r"b\nc"\r\r\nd',
    '\N{BYTE ORDER MARK}"nofinesset";libactivite\n1;x\n\n2;y',
    "COM,REG,DEP\n1,2,3\n",
    "COM;DEP\n",
    "<html>",
]

VALUE_POOLS = {
    "nofinesset": IDS,
    "nofinessej": [None, "", "1", "000000001", "2", "3"],
    "departement": DEPARTMENTS,
    "dep_code": DEPARTMENTS,
    "reg_code": [None, "", "01", "1", "76", "76", "76", " 7/6"],
    "commune": COMMUNE_NUMBERS,
    "code_insee": COMMUNE_KEYS,
    "nom_standard": [None, "", "Montaut", "montaut", "Elne"],
    "population": NUMBERS,
    "capinstot": NUMBERS,
    "latitude_centre": [None, "x", "43.58", "43.6", "43.6", "44.9", "0"],
    "longitude_centre": [None, "1.45", "1.5", "1.5", "3", "-0.01"],
    "coordxet": [
        None,
        "0",
        "1,5",
        "574960",
        "574960.0",
        "578000",
        "578000",
        "700000",
        "6277723",
        "1.45",
    ],
    "coordyet": [
        None,
        "0",
        "6277723",
        "6277723",
        "6277723",
        "6281000",
        "6600000",
        "574960",
    ],
    "libcategetab": [
        None,
        "",
        "Pharmacie",
        "PHARMACIE",
        "ph\nrm",
        "École",
        "Ecoles",
        "a\\b",
        "Pension de famille",
        "Soins de longue durée",
        "HÉBERGEMENT",
        "He\N{COMBINING ACUTE ACCENT}bergement",
    ],
    "libde": [
        None,
        "",
        "EHPAD",
        "Personnes   Âgées",
        "Aide alimentaire",
        "Maisons relais",
        "Cure sociale",
    ],
    "libactivite": [
        None,
        "",
        "Médecine d'urgence",
        "MÉDECINE D'URGENCE",
        "Médecine d’urgence",
        "Greffe",
        "Examen des caractéristiques génétiques",
    ],
    "siret": [None] * 30
    + ["1", "00000000000001", "00000000000002", "00000000000002\n", "0000000000000a"],
    "datefin": DATES,
}


def write(output_dir: Path, size: int = 1, seed: int = 0) -> str:
    """Write all input tables to ``output_dir``, with row counts scaled by ``size``."""
    rng = random.Random(seed)

    def sample_values(
        pool: list, num_rows: int, data_type: pa.DataType = pa.string()
    ) -> pa.Array:
        return pa.array(rng.choices(pool, k=num_rows * size), data_type)

    def generate_ids(num_rows: int, start: int = 1) -> pa.Array:
        return pa.array(range(start, start + num_rows * size), pa.int64())

    def sample_string_columns(
        columns: tuple[str, ...], num_rows: int, **pool_overrides: list
    ) -> dict[str, pa.Array]:
        return {
            name: sample_values(
                (VALUE_POOLS | pool_overrides).get(name, TEXTS), num_rows
            )
            for name in columns
        }

    def add_duplicates(columns: dict[str, pa.Array]) -> pa.Table:
        table = pa.table(columns)
        return pa.concat_tables([table, table.slice(0, table.num_rows // 5)])

    timestamp_type = pa.timestamp("us", "UTC")
    skewed_ids = [*IDS, "999999999", *[HOT_ID] * (len(IDS) // 2)]
    commune_keys = FORMER_COMMUNE_KEYS * 2 + COMMUNE_KEYS
    tables = {
        "raw_facilities": add_duplicates(
            sample_string_columns(FACILITIES.columns, 150)
        ),
        "raw_equipment": add_duplicates(
            sample_string_columns(EQUIPMENT.columns, 200, nofinesset=skewed_ids)
        ),
        "raw_activities": add_duplicates(
            sample_string_columns(ACTIVITIES.columns, 80, nofinesset=skewed_ids)
        ),
        "raw_communes": add_duplicates(sample_string_columns(COMMUNES.columns, 20)),
        "commune_codes": add_duplicates(
            sample_string_columns(
                ("com", "typecom", "comparent"),
                25,
                com=commune_keys,
                comparent=commune_keys,
            )
        ),
        "facility_updates": add_duplicates(
            {
                "update_id": generate_ids(50),
                "changed_at": sample_values(
                    [None, *TIMESTAMPS[:3]], 50, timestamp_type
                ),
                "received_at": sample_values(TIMESTAMPS, 50, timestamp_type),
                "closed": sample_values([None, False, False, True], 50, pa.bool_()),
                **sample_string_columns(FACILITY_FIELDS, 50, nofinesset=skewed_ids),
            }
        ),
        "department_updates": {
            "revision_id": generate_ids(20),
            **sample_string_columns(
                ("code_dept", "nom_dept"),
                20,
                code_dept=DEPARTMENTS,
                nom_dept=[None, "", "Nord", "Sud"],
            ),
            "population": sample_values([None, 0, 7], 20, pa.int64()),
        },
        "source_manifest": {
            "file_id": generate_ids(80),
            "sender_id": sample_values([1, 1, 1, 2, 3], 80, pa.int64()),
            "source": sample_values(SOURCE_NAMES, 80),
            "due_at": sample_values(TIMESTAMPS, 80, timestamp_type),
            "min_rows": sample_values([-1, 0, 1, 3], 80, pa.int64()),
        },
        "landed_files": {
            "file_id": generate_ids(80, start=41),
            "sender_id": sample_values([1, 1, 1, 2, 4], 80, pa.int64()),
            "source": sample_values(SOURCE_NAMES, 80),
            "landed_at": sample_values(TIMESTAMPS, 80, timestamp_type),
            "content": sample_values(FILE_CONTENTS, 80),
        },
        "lookup_requests": {
            "request_id": generate_ids(400),
            "route": sample_values(
                ["detail", "facility", "equipment", "activities"]
                + ["list", "search"] * 4,
                400,
            ),
            "nofinesset": sample_values(skewed_ids, 400),
            "departement": sample_values([None, None, "", "9", "31", " 31"], 400),
            "commune": sample_values([None, None, "", "Montaut", "ELNE"], 400),
            "groupe": sample_values(
                [None, None, "", "Autres", "Soins de ville", "autres"], 400
            ),
            "categorie": sample_values(
                [
                    None,
                    "",
                    "%",
                    "_",
                    "PH_RM",
                    "p%cie",
                    "école",
                    "Écol",
                    "a\\b",
                    "de famille",
                ],
                400,
            ),
            "avec_coordonnees": sample_values([None, True, False], 400, pa.bool_()),
            "page_limit": sample_values(
                [None, 0, 1, 7, 7, 1000, 1001], 400, pa.int32()
            ),
            "page_offset": sample_values(
                [None, -1, 0, 0, 3, 17, 2**31 - 1], 400, pa.int32()
            ),
        },
    }
    for name, table in tables.items():
        pq.write_table(pa.table(table), output_dir / f"{name}.parquet")
    return str(output_dir)
