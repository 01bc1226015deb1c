"""Tests for parsing landed files, checked against a character-by-character reference parser."""

from __future__ import annotations

import random
import re

import pyarrow.parquet as pq
import pytest

from careatlas.operators import parsing
from careatlas.plans.collect import ingest_equipment
from careatlas.schemas import ACTIVITIES, EQUIPMENT
from careatlas.sources.storage import load_table
from careatlas.sources.tables import create_literal_table
from tests.slow_reader import get_field, parse_records
from tests.support import bag, collect_tuples


def parse_number(value):
    decimal_match = re.fullmatch(
        r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", value or "", re.ASCII
    )
    return float(value) if decimal_match and abs(float(value)) != float("inf") else None


def expected_rows(files, source, required=()):
    for file_id, source_name, content in files:
        header, *records = parse_records(content) or [[]]
        if source_name == source.name and set(required) <= set(header):
            for record in records:
                yield file_id, *[
                    get_field(record, header.index(c)) if c in header else None
                    for c in source.columns
                ]


def expected_types(files):
    string_positions = {
        source.name: positions for source, positions in parsing.CODE_POSITIONS.items()
    }
    for file_id, source_name, content in files:
        header, *records = parse_records(content) or [[]]
        for position, name in enumerate(
            header if source_name in string_positions else []
        ):
            values = [get_field(record, position) for record in records]
            if position in string_positions[source_name] or not records:
                inferred_type = "string"
            elif all(
                re.fullmatch(r"\s*[+-]?\d+\s*", v or "", re.ASCII)
                and abs(int(v)) < 2**63
                for v in values
            ):
                inferred_type = "bigint"
            else:
                inferred_type = (
                    "double"
                    if all(v is None or parse_number(v) is not None for v in values)
                    else "string"
                )
            yield file_id, position, name, inferred_type, values.count(None)


def make_landing_table(spark, files):
    return create_literal_table(
        spark, files, "file_id long, source string, content string"
    ).repartition(2)


@pytest.fixture(scope="module")
def files(sample_dir):
    """Return the sample landed files plus synthetic, deliberately malformed ones."""
    rng = random.Random(0)
    headers = [
        "",
        "nofinesset;libde;capinstot;rsej;x\n",
        '\N{BYTE ORDER MARK}"rsej";libde;rsej;nofinesset;NA;;capinstot\r\n',
        "\r\nlibde;Nofinesset;datefin\r",
        '"no""";"nofin"esset;"a\nb";libde\n',
    ]
    tokens = [
        '"',
        '""',
        '"q"',
        ";",
        ";",
        ";",
        "\n",
        "\n",
        "\r",
        "\r\n",
        "7",
        " 08 ",
        "1.5",
        "9" * 19,
        "NA",
        "é",
        " ",
    ]
    fuzzed_files = [
        (
            -i,
            rng.choice(["activities", "equipment", "facilities", "communes"]),
            rng.choice(headers) + "".join(rng.choices(tokens, k=rng.randrange(14))),
        )
        for i in range(1, 3000)
    ]
    sample = pq.read_table(
        f"{sample_dir}/landed_files.parquet", columns=["file_id", "source", "content"]
    )
    return fuzzed_files + [tuple(row.values()) for row in sample.to_pylist()]


def test_scanned_rows_and_rejected_files_match_reference_parser(spark, files):
    scan = parsing.scan_files(make_landing_table(spark, files), ACTIVITIES)
    assert bag(scan.rows) == bag(expected_rows(files, ACTIVITIES))
    rejected = [
        (file_id,)
        for file_id, source, content in files
        if source == "activities" and parse_records(content) is None
    ]
    assert bag(scan.rejected, "file_id") == bag(rejected)


def test_infers_column_types(spark, files):
    assert bag(parsing.column_types(make_landing_table(spark, files))) == bag(
        expected_types(files)
    )


def test_cells_are_cast_to_inferred_column_type(spark, files):
    records_by_file = {
        file_id: (parse_records(content) or [])[1:] for file_id, _, content in files
    }

    def to_typed_values(value, dtype):
        converters = {"string": str, "bigint": int, "double": float}
        return [
            convert(value) if value and name == dtype else None
            for name, convert in converters.items()
        ]

    expected = [
        (file_id, row_number, position, name, dtype, *to_typed_values(value, dtype))
        for file_id, position, name, dtype, _ in expected_types(files)
        for row_number, value in enumerate(
            (get_field(record, position) for record in records_by_file[file_id]), 1
        )
    ]
    assert bag(parsing.parse_typed_cells(make_landing_table(spark, files))) == bag(
        expected
    )


def test_equipment_ingestion_is_idempotent(spark, files, output_dir):
    expected = [
        (file_id, facility_id and facility_id.zfill(9), *labels, parse_number(capacity))
        for file_id, facility_id, *labels, capacity, _, _ in expected_rows(
            files, EQUIPMENT, EQUIPMENT.needed
        )
    ]
    for _ in range(2):
        ingest_equipment(make_landing_table(spark, files), output_dir)
    assert bag(load_table(spark, f"{output_dir}/landed_equipment")) == bag(expected)


def test_invalid_files_are_quarantined_with_reason(spark, output_dir):
    # Synthetic invalid files.
    reasons = {
        'nofinesset;libde\n1;"open': "unclosed_quote",
        "nofinesset;libde\n1;a;b": "too_many_fields",
        "nofinesset;LIBDE\n1;a": "missing_column_libde",
        "": "missing_column_nofinesset",
    }
    contents = ["libde;nofinesset\nCure;1", *reasons]
    df = ingest_equipment(
        make_landing_table(
            spark, [(n, "equipment", c) for n, c in enumerate(contents)]
        ),
        output_dir,
    )
    assert collect_tuples(df) == [(0, "000000001", None, "Cure", None, None, None)]
    assert (
        dict(
            collect_tuples(
                load_table(spark, f"{output_dir}/quarantine"), "content", "reason"
            )
        )
        == reasons
    )


def test_large_field_and_many_records_do_not_overflow_stack(spark):
    content = 'nofinesset;rsej\n1;"' + 'a""\n' * 100_000 + '"\n' + '2;"b"\n' * 50_000
    df = parsing.scan_files(
        make_landing_table(spark, [(1, "activities", content)]), ACTIVITIES
    ).rows
    assert collect_tuples(
        df.selectExpr("count(*) AS nb", "max(length(rsej)) AS longest")
    ) == [(50_001, 300_000)]
