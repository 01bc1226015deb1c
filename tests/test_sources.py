"""Tests for delimited file I/O, the file audit, versioned folders and scratch directories."""

from __future__ import annotations

import gzip
import hashlib
import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from careatlas.functions.delimited import MISSING_TOKENS
from careatlas.schemas import ACTIVITIES, COMMUNES, EQUIPMENT, FACILITIES, SOURCES
from careatlas.session import (
    CHECKPOINT_DIR_CONF,
    run_concurrently,
    create_scratch_dir,
    get_shared_dir,
)
from careatlas.sources import audit, records
from careatlas.sources.audit import audit_extracts, file_digests, measure_extracts
from careatlas.sources.delimited import (
    DelimitedFiles,
    read_delimited,
    read_inferred,
    read_typed,
    write_delimited,
)
from careatlas.sources.storage import VersionedFolder, load_table, save_table
from careatlas.sources.tables import create_literal_table
from tests.slow_reader import get_field, parse_records
from tests.support import bag, get_query_plan, session_conf, collect_tuples


def write_file(folder: Path, content: str, name: str = "extract.csv") -> str:
    folder.mkdir(exist_ok=True)
    (folder / name).write_bytes(content.encode())
    return str(folder / name)


def override_split_size(spark, split_bytes: int):
    conf = {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.files.maxPartitionNum": "16",
    }
    return session_conf(spark, conf)


def test_export_round_trips_arbitrary_strings_and_numbers(spark, tmp_path):
    rng = random.Random(0)
    tokens = [
        *"\"',;\\\n\r \t#0aé\x00",
        "\r\n",
        "NA",
        "\N{BYTE ORDER MARK}",
        "\N{GRINNING FACE}",
    ]

    def random_text():
        return rng.choice(
            [None, *["".join(rng.choices(tokens, k=rng.randrange(5)))] * 9]
        )

    rows = [
        (
            random_text(),
            random_text(),
            rng.uniform(-9, 9) ** 19,
            -(2**62),
            random_text(),
        )
        for _ in range(3000)
    ]
    rows.append((None,) * 5)
    schema = StructType.fromDDL("a string, b string, real double, whole long, c string")
    write_delimited(create_literal_table(spark, rows, schema), str(tmp_path / "export"))
    expected = [
        tuple(None if value in MISSING_TOKENS else value for value in row)
        for row in rows
    ]
    assert bag(read_typed(spark, str(tmp_path / "export"), schema)) == bag(expected)
    untyped_df = read_delimited(spark, str(tmp_path / "export"), ",")
    assert bag(untyped_df, "a", "b", "c") == bag(
        (a, b, c) for a, b, _, _, c in expected
    )


@pytest.mark.parametrize("end", ["\n", "\r\n", "\r"])
def test_columns_are_resolved_by_header_name(spark, tmp_path, end):
    lines = ['\N{BYTE ORDER MARK}"b";a;c', '001;"x ""y""; z"; n ', "", '"NA";', "short"]
    df = read_delimited(spark, write_file(tmp_path, end.join(lines)), ";")
    assert "csv" in get_query_plan(df)
    assert collect_tuples(df, "a", "b", "c") == [
        ('x "y"; z', "001", " n "),
        (None, None, None),
        (None, "short", None),
    ]


# Synthetic files with irregular quoting and line endings.
@pytest.mark.parametrize(
    "content",
    [
        'a;b\n"two\n\nlines;";"""\n"\n',
        'a;b\n"x"y;z\n1;2\n',
        'a;b\n""x;"y" \n',
        'a;b\nx"y;z"\n "x;y"',
        'a;b\r\n"x\r\ny";"p\nq"\r\n',
        'a;b\n"x\ry";z\n',
        "a;b\n1;2\r\n3;4\r5;6\n",
        "a;b\r\n1;2\n",
        '\n\na;b\n \n""\n;\n',
        "a;b",
        'a;b\n"Les Pins" annexe;z\n3;4\r\n',
        'a;b\r"x\ry";"\r\n"\r1;2\r',
    ],
)
@pytest.mark.parametrize("split_bytes", [3, 10**6])
def test_irregular_files_match_reference_parser(spark, tmp_path, content, split_bytes):
    expected = [
        (get_field(record, 0), get_field(record, 1))
        for record in parse_records(content)[1:]
    ]
    with override_split_size(spark, split_bytes):
        files = DelimitedFiles.inspect(spark, write_file(tmp_path, content), ";")
        df = files.scan().rows
    assert bag(df) == bag(expected)
    assert df.count() == len(expected)


@pytest.mark.parametrize("split_bytes", [16, 10**6])
def test_fuzzed_files_are_parsed_or_rejected_like_reference_parser(
    spark, tmp_path, split_bytes
):
    # Synthetic mix of deliberately malformed and well-formed files.
    rng = random.Random(0)
    headers = ["a;b;c\n", '\N{BYTE ORDER MARK}"c";a;x;y\r\n', '\r"x\ny";b;"a";c;a\r']
    tokens = [
        '"',
        '"',
        '""',
        '"q"',
        ";",
        ';"',
        "\n",
        "\n",
        "\r",
        "\r\n",
        "7",
        "NA",
        "é",
        " ",
        "\N{BYTE ORDER MARK}",
    ]
    fields = [
        "",
        " ",
        "#",
        "\x00",
        "\\",
        "a",
        '""',
        '""""',
        '";"',
        '" ""\\"" "',
        '"NA"',
        "\N{BYTE ORDER MARK}",
    ]
    bodies = ["".join(rng.choices(tokens, k=rng.randrange(30))) for _ in range(150)]
    bodies += [
        "\n".join(";".join(rng.choices(fields, k=3)) for _ in range(9))
        for _ in range(50)
    ]
    expected, expected_rejected = [], set()
    for i, body in enumerate(bodies):
        content = rng.choice(headers) + body
        write_file(tmp_path / "many parts", content, f"{i}.csv")
        if parse_records(content) is None:
            expected_rejected.add(f"{i}.csv")
            continue
        header, *rows = parse_records(content)
        expected += [
            tuple(
                get_field(row, header.index(c)) if c in header else None for c in "abc"
            )
            for row in rows
        ]
    with override_split_size(spark, split_bytes):
        scan = DelimitedFiles.inspect(spark, str(tmp_path / "many parts"), ";").scan()
    assert bag(scan.rows, "a", "b", "c") == bag(expected)
    assert {Path(uri).name for uri in scan.rejected} == expected_rejected


@pytest.mark.parametrize("value", ["1", '12" wide'])
def test_file_without_multiline_fields_is_read_in_parallel(spark, tmp_path, value):
    path = write_file(tmp_path, "a;b\r\n" + f'{value};"x;y"\r\n' * 1000)
    with override_split_size(spark, 1000):
        df = read_delimited(spark, path, ";")
        assert df.rdd.getNumPartitions() > 5
        assert collect_tuples(df) == [(value, "x;y")] * 1000


@pytest.mark.parametrize("ends", [["\n"], ["\r"], ["\r\n", "\n", "\r\n\r\n"]])
def test_file_with_multiline_fields_is_read_in_parallel(spark, tmp_path, ends):
    rng = random.Random(0)
    fields = [
        "",
        "é",
        '"x;y"',
        '"two\nlines"',
        '"""\r\n"',
        '"' + "long\n\n" * 100 + '"',
        '12" wide',
        '"stray"s"',
    ]
    lines = [
        f"{n};{rng.choice(fields)}".replace("\n", ends[0]) + rng.choice(ends)
        for n in range(200)
    ]
    content = f'\N{BYTE ORDER MARK}{ends[0]}"a";b{ends[0]}' + "".join(lines) + "a;b"
    with override_split_size(spark, 400):
        files = DelimitedFiles.inspect(spark, write_file(tmp_path, content), ";")
        split_counts_df = (
            records.read_raw_lines(spark, files.path, files.files)
            .groupBy("split")
            .count()
        )
        assert split_counts_df.count() > len(content) / 500
        df = files.scan().rows
    assert bag(df) == bag(
        (get_field(record, 0), get_field(record, 1))
        for record in parse_records(content)[1:]
    )


@pytest.mark.parametrize("batch_rows", [7, 10_000])
def test_only_records_spanning_splits_are_shuffled_or_materialized(
    spark, tmp_path, stored_by_reader, batch_rows
):
    expected = [(str(n), "line\n" * (n % 20) + "end") for n in range(1000)]
    path = write_file(tmp_path, "a;b\n" + "".join(f'{a};"{b}"\n' for a, b in expected))
    with session_conf(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)}
    ):
        with override_split_size(spark, 10_000):
            df = read_delimited(spark, path, ";")
        with override_split_size(spark, 7_000):
            assert bag(df) == bag(expected)
    assert sum(stored_by_reader) <= 12
    assert (
        df.sparkSession is spark
        and "Exchange hashpartitioning" not in get_query_plan(df)
    )


def test_preserves_bom_in_record_at_start_of_split(spark, tmp_path):
    value = "\N{BYTE ORDER MARK}x"
    with override_split_size(spark, 16):
        df = read_delimited(
            spark, write_file(tmp_path, "a;b\n" + f"{value};1\n" * 20), ";"
        )
        assert collect_tuples(df) == [(value, "1")] * 20


def test_compressed_files_round_trip(spark, tmp_path):
    df = create_literal_table(
        spark, [("09", 'two\r\nlines; "quoted"'), ("31", None)], "a string, b string"
    )
    write_delimited(df, str(tmp_path / "packed"), rows_per_file=1, compression="gzip")
    assert {part.suffix for part in tmp_path.glob("packed/part-*")} == {".gz"}
    assert bag(read_delimited(spark, str(tmp_path / "packed"), ",")) == bag(df)


@pytest.mark.parametrize(
    "value", ["one line " * 10, "two\nlines" + "." * 81], ids=["one_line", "two_lines"]
)
def test_compressed_files_are_partitioned_by_uncompressed_size(spark, tmp_path, value):
    for part in range(24):
        content = "a;b\n" + f'{part:02};"{value}"\n' * 1000
        (tmp_path / f"{part}.csv.gz").write_bytes(gzip.compress(content.encode()))
    conf = {
        "spark.sql.files.maxPartitionBytes": "200k",
        "spark.sql.files.openCostInBytes": "0",
    }
    with session_conf(spark, conf):
        df = read_delimited(spark, str(tmp_path), ";")
        partition_sizes = [
            size
            for (size,) in collect_tuples(
                df.groupBy(spark_partition_id()).count(), "count"
            )
        ]
    assert max(partition_sizes) * len(value) <= 200 * 1024
    assert bag(df.groupBy("a", "b").count()) == [
        (f"{part:02}", value, 1000) for part in range(24)
    ]


def test_duplicate_column_names_resolve_to_first_case_sensitive_match(spark, tmp_path):
    df = read_delimited(spark, write_file(tmp_path, "A;a;a;;b.c\n1;2;3;4;5\n"), ";")
    assert collect_tuples(df, "a") == [("2",)]
    assert collect_tuples(df.distinct()) == [("1", "2", "3", "4", "5")]


def test_invalid_files_are_rejected_with_reason_without_blocking_valid_files(
    spark, tmp_path
):
    # Synthetic invalid files.
    reasons = {
        "a;b\n1;2;3\n": "too_many_fields",
        'a;b\n"1"x;2;3': "too_many_fields",
        'a;b\n"1;2\n3;4\n': "unclosed_quote",
        'a;b\n1;"2\n3;4\n': "unclosed_quote",
        "<html>Not found</html>": "missing_column_a",
        "\n\n": "no_header",
    }
    file_names = [
        Path(write_file(tmp_path, content, f"{i}.csv")).name
        for i, content in enumerate(reasons)
    ]
    with pytest.raises(ValueError, match="0.csv has no usable file: too_many_fields"):
        read_delimited(spark, f"{tmp_path}/0.csv", ";")

    write_file(tmp_path, "a;b\n5;6\n")
    scan = DelimitedFiles.inspect(spark, str(tmp_path), ";").scan(required=["a"])
    assert collect_tuples(scan.rows) == [("5", "6")]
    assert {Path(uri).name: reason for uri, reason in scan.rejected.items()} == dict(
        zip(file_names, reasons.values())
    )


@pytest.mark.parametrize("record", ["1x;2", '"1"x;2'])
def test_files_with_different_headers_are_unioned_by_name(spark, tmp_path, record):
    write_file(tmp_path, f"a;b\n{record}\n", "first.csv")
    write_file(tmp_path, "c;b;a\n5;4;3\n", "second.csv")
    assert bag(read_delimited(spark, str(tmp_path), ";"), "a", "b", "c") == [
        ("1x", "2", None),
        ("3", "4", "5"),
    ]


def test_infers_column_types_except_at_text_positions(spark, tmp_path):
    path = write_file(
        tmp_path, f"code;whole;gaps;text\n007;007;007;007\n008;{2**63 - 1};NA;x\n"
    )
    df = read_inferred(spark, path, ";", text_positions=[0])
    assert [dtype for _, dtype in df.dtypes] == ["string", "bigint", "double", "string"]
    assert bag(df) == [("007", 7, 7.0, "007"), ("008", 2**63 - 1, None, "x")]


@pytest.fixture
def extracts(spark, tmp_path):
    for i, content in enumerate(["h\r\n1\r\n\r\né", "h\n1\n"]):
        write_file(tmp_path / "two parts", content, f"{i}.csv")
    paths = {
        FACILITIES: str(tmp_path / "two parts"),
        EQUIPMENT: write_file(tmp_path, "h\n1\n2\n3\n", "short.csv"),
        ACTIVITIES: write_file(tmp_path, "", "empty.csv"),
        COMMUNES: str(tmp_path / "absent.csv"),
    }
    return {
        source: DelimitedFiles.inspect(spark, path, ";")
        for source, path in paths.items()
    }


def test_audit_flags_missing_empty_and_short_extracts(spark, extracts):
    report = audit_extracts(spark, extracts, dict.fromkeys(SOURCES, 4)).collect()
    assert {row.source: (row.nb_bytes, row.nb_rows, row.status) for row in report} == {
        "facilities": (14, 4, "ok"),
        "equipment": (8, 3, "too_few_rows"),
        "activities": (0, 0, "empty"),
        "communes": (None, None, "missing"),
    }


@pytest.mark.parametrize("split_bytes", [5, 10**6])
def test_file_digests_match_md5_for_arbitrary_bytes(spark, tmp_path, split_bytes):
    bodies = [
        b"a",
        b"\n",
        b"h\r\n1\r\n\r\n\xc3\xa9",
        b"h\n1\n\n",
        b"h\r1\r" * 9,
        b"\xff\x00\n\xc3",
        b"line\n" * 9,
    ]
    contents = [
        bom + body for bom in (b"", "\N{BYTE ORDER MARK}".encode()) for body in bodies
    ]
    for i, content in enumerate(contents):
        (tmp_path / str(i)).write_bytes(content)
    with override_split_size(spark, split_bytes), session_conf(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}
    ):
        digests = file_digests(DelimitedFiles.inspect(spark, str(tmp_path), ";"))
    expected = {
        str(i): hashlib.md5(content).hexdigest() for i, content in enumerate(contents)
    }
    assert {Path(uri).name: digest for uri, digest in digests.items()} == expected


def test_compressed_files_are_hashed_without_decompression(spark, tmp_path):
    contents = {"plain.csv": b"h\n1\n", "packed.csv.gz": gzip.compress(b"h\n1\n2\n")}
    folder = tmp_path / "two parts"
    folder.mkdir()
    for name, content in contents.items():
        (folder / name).write_bytes(content)
    metrics_df = measure_extracts(
        spark, {EQUIPMENT: DelimitedFiles.inspect(spark, str(folder), ";")}
    )
    expected = [
        (n, len(part), hashlib.md5(part).hexdigest(), None)
        for n, part in enumerate(contents.values(), 1)
    ]
    assert bag(metrics_df, "nb_rows", "nb_bytes", "md5", "error") == expected


def test_size_and_row_count_are_reported_when_hashing_fails(
    spark, extracts, monkeypatch
):
    def failing_file_digests(extract):
        if extract is extracts[FACILITIES]:
            spark.sql("SELECT raise_error('access denied')").collect()
        return file_digests(extract)

    monkeypatch.setattr(audit, "file_digests", failing_file_digests)
    metrics_df = measure_extracts(spark, extracts).selectExpr(
        "*", "error LIKE '%access denied%' AS denied"
    )
    hashed_row = (8, 3, hashlib.md5(b"h\n1\n2\n3\n").hexdigest(), None)
    assert bag(metrics_df, "nb_bytes", "nb_rows", "md5", "denied") == [
        (10, 3, None, True),
        (4, 1, None, True),
        hashed_row,
    ]


def test_uncommitted_version_is_never_read(spark, output_dir):
    with pytest.raises(FileNotFoundError):
        load_table(spark, output_dir)
    first_version_df = save_table(spark.range(1), output_dir)
    with pytest.raises(InterruptedError), VersionedFolder(
        spark, output_dir
    ).new_version() as version:
        spark.range(2).write.parquet(version.path)
        raise InterruptedError
    assert load_table(spark, output_dir).count() == 1

    save_table(spark.range(3), output_dir)
    assert load_table(spark, output_dir).count() == 3
    assert first_version_df.count() == 1


def test_retention_deletes_only_versions_from_same_writer(spark, output_dir):
    save_table(spark.range(1), output_dir)
    folder = VersionedFolder(spark, output_dir, keep=2)
    for _ in range(4):
        with folder.new_version():
            pass
    assert [Path(version.path).name[:9] for version in folder.versions()] == [
        "v00000005",
        "v00000004",
        "v00000001",
    ]


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    first_dir = create_scratch_dir(spark, "test")
    second_dir = create_scratch_dir(spark, "test")
    assert first_dir != second_dir
    assert first_dir.startswith(
        spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONF):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_run_concurrently_propagates_exceptions(spark):
    assert run_concurrently(spark, [spark.range(2).count, spark.range(3).count]) == [
        2,
        3,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(2).count, lambda: 1 / 0])
