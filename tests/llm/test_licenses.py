"""Check that reformatted licences match and modified or merely mentioned ones do not. Copyright holders are fictional."""

from __future__ import annotations

import re
import textwrap

import pytest
from pyspark.sql.functions import col

from careatlas.llm import queries
from careatlas.llm.license_catalog import (
    load_builtin_licenses,
    load_licenses_from_files,
)
from careatlas.llm.licenses import canonicalize_text, scan_licenses
from careatlas.sources.tables import create_literal_table, read_input
from tests.llm.support import make_documents_df
from tests.support import bag, get_query_plan, collect_tuples

NO_LICENSE_RESULT = ([], None, False)


@pytest.fixture(scope="module")
def texts(spark):
    """Map each built-in licence that has a full text to that text, without its title."""
    return dict(
        collect_tuples(
            load_builtin_licenses(spark).where("startswith(text, '\n')"),
            "license",
            "text",
        )
    )


def test_canonicalize_text_normalizes_formatting_and_preserves_content(spark):
    cases = {
        " * The “LICENCE” —\r\n * is_here!": "the license is here",
        "# Copyright (C) 2001-2024 Jane Example\n© Example Ltd\nText": "text",
        "Copyright 2020 Example. All rights reserved.\nText": "text",
        "Copyright 2020 Example. All Rights Reserved.": "all rights reserved",
        "the above\ncopyright notice": "the above copyright notice",
        "1. First\n (b) Second\n- iv) Third": "first second third",
        "Sub-licence & authorise the Copyright\nOwner": "sublicense and authorize the copyright holder",
        "Version 2.0, v2, GPLv2 or 2.1": "2 2 gpl 2 or 2 1",
        "": "",
        None: None,
    }
    df = create_literal_table(spark, [(text,) for text in cases], "text string")
    assert dict(df.select("text", canonicalize_text(col("text"))).collect()) == cases


def test_matches_licenses_at_document_paragraph_and_line_level(
    spark, texts, either_size
):
    rewrapped = textwrap.fill(
        texts["MIT"].replace("sublicense", "sub-licence").replace('"', "'"), 50
    )
    commented = textwrap.indent(
        f"Copyright 1999 Example\nAll rights reserved.\n{texts['BSD-3-Clause']}", "// "
    )
    cases = [
        (
            f"MIT Licence\n\nCopyright (c) 2024 Jane Example\n\n{rewrapped.upper()}",
            (["MIT"], "permissive", True),
        ),
        (
            commented.replace("1. ", "* "),
            (["All-Rights-Reserved", "BSD-3-Clause"], "permissive", True),
        ),
        (texts["BSD-2-Clause"], (["BSD-2-Clause"], "permissive", True)),
        (f"Prose.\n\n{texts['ISC']}\n\nMore prose.", (["ISC"], "permissive", False)),
        (
            "/* SPDX-License-Identifier: GPL-2.0-only */\nint x;",
            (["GPL-2.0"], "copyleft", False),
        ),
        (
            "© 2020 Example. Licensed under the GPLv3\nProse",
            (["GPL-3.0"], "copyleft", False),
        ),
        (
            "Released under the MIT licence\n"
            + "Prose.\n" * 200_000
            + "licensed under cc by-nc 4.0",
            (["CC-BY-NC-4.0", "MIT"], "non_commercial", False),
        ),
        (texts["MIT"].replace("free of charge", "for a fee"), NO_LICENSE_RESULT),
        ("This is not released under the MIT License.", NO_LICENSE_RESULT),
        ("Copyright 2024 Example", NO_LICENSE_RESULT),
        ("", NO_LICENSE_RESULT),
        (None, NO_LICENSE_RESULT),
    ]
    rows = [(doc_id, text) for doc_id, (text, _) in enumerate(cases)]
    result_df = scan_licenses(
        make_documents_df(spark, [*rows, rows[0], (None, "All rights reserved")])
    )
    expected = [(doc_id, *finding) for doc_id, (_, finding) in enumerate(cases)]
    assert bag(result_df) == bag(
        [*expected, (None, ["All-Rights-Reserved"], "reserved", True)]
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_query_plan(result_df)
    )


def test_custom_licenses_match_without_license_keywords(spark, tmp_path):
    for name, text in {
        "Beer.txt": "Do as you like;\nbuy me a beer.",
        "Ale": "Do as you like, buy me a beer",
    }.items():
        (tmp_path / name).write_text(text)
    documents_df = make_documents_df(
        spark,
        [(1, "DO AS YOU LIKE. BUY ME A BEER!"), (2, "Released under the MIT License.")],
    )
    result_df = scan_licenses(
        documents_df, load_licenses_from_files(spark, str(tmp_path))
    )
    assert bag(result_df) == [
        (1, ["Ale", "Beer"], "other", True),
        (2, *NO_LICENSE_RESULT),
    ]


def test_empty_tables(spark):
    assert scan_licenses(make_documents_df(spark, [])).isEmpty()
    assert collect_tuples(
        scan_licenses(
            make_documents_df(spark, [(1, "x")]), load_builtin_licenses(spark).limit(0)
        )
    ) == [(1, *NO_LICENSE_RESULT)]


def test_detects_all_sample_notices_without_false_positives(spark, sample_dir):
    documents_df = read_input(spark, sample_dir, "documents")
    with_notice_df = documents_df.where(
        col("text").rlike("(?i)(licensed|released) under|rights reserved")
    )
    result_df = queries.document_licenses(spark, sample_dir)
    assert result_df.count() == documents_df.count()
    assert (
        bag(result_df.where("size(licenses) > 0"), "doc_id")
        == bag(with_notice_df, "doc_id")
        != []
    )
