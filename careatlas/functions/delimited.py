"""Parsing of delimited text stored in a column, where Spark's file reader cannot be used.

Records end at LF, CRLF or CR. A field that starts with a double quote may contain separators, line breaks and
doubled quotes up to its closing quote. Any text after that is part of the same field, and other quotes are literal.
All patterns use possessive quantifiers, so matching takes linear time and constant stack space for any file size.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substr,
    substring_index,
    transform,
    when,
)

from careatlas.functions.columns import ColumnOrName, as_column, reusable

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Strings that spreadsheets and DataFrame libraries write for a missing value.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_OPEN_QUOTE_PATTERN = r'"(?:[^"]++|"")*+'


def _unquoted_text_pattern(separator: str) -> str:
    return rf"[^{re.escape(separator)}\r\n]*+"


def _record_pattern(field: str, separator: str) -> str:
    return rf"{field}(?:{re.escape(separator)}{field})*+"


def count_occurrences(column: ColumnOrName, substring: str) -> Column:
    """Count occurrences of ``substring`` using byte lengths, which avoids building an array of matches."""
    removed_bytes = octet_length(column) - octet_length(replace(column, lit(substring)))
    return (removed_bytes / len(substring.encode())).cast("long")


@reusable
def without_byte_order_mark(content: ColumnOrName) -> Column:
    text = as_column(content)
    return when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


@reusable
def lines_after_header(content: ColumnOrName) -> Column:
    """Count physical lines after the header, including quoted line breaks, blank lines and an unterminated last line."""
    text = as_column(content)
    line_break_count = (
        count_occurrences(text, "\n")
        + count_occurrences(text, "\r")
        - count_occurrences(text, "\r\n")
    )
    return line_break_count - (text.endswith("\n") | text.endswith("\r")).cast("long")


@reusable
def first_line(content: ColumnOrName) -> Column:
    return without_byte_order_mark(
        substring_index(substring_index(content, "\n", 1), "\r", 1)
    )


@reusable
def split_records(content: ColumnOrName, separator: str) -> Column:
    """Split text into records, skipping empty lines. An unclosed quote extends to the end of the text."""
    text = as_column(content)
    field_start_pattern = rf"(?<![^{re.escape(separator)}\r\n])"
    record_pattern = (
        rf'(?:[^"\r\n]++|{field_start_pattern}{_OPEN_QUOTE_PATTERN}"?+|")++'
    )
    is_single_line = (text != "") & ~text.contains("\n") & ~text.contains("\r")
    return when(is_single_line, array(text)).otherwise(
        regexp_extract_all(text, lit(record_pattern), 0)
    )


@reusable
def split_fields(record: ColumnOrName, separator: str) -> Column:
    """Split a record into raw fields, preserving their quotes."""
    text = as_column(record)
    separator_pattern = re.escape(separator)
    field_pattern = rf'((?:{_OPEN_QUOTE_PATTERN}"?+)?+{_unquoted_text_pattern(separator)}){separator_pattern}'
    quote_aware_fields = regexp_extract_all(
        concat(text, lit(separator)), lit(field_pattern), 1
    )
    return when(text.contains('"'), quote_aware_fields).otherwise(
        split(text, separator_pattern)
    )


@reusable
def field_values(record: ColumnOrName, separator: str) -> Column:
    """Split a record into unquoted field values."""
    return transform(split_fields(record, separator), lambda field: unquoted(field))


@reusable
def field_count(record: ColumnOrName, separator: str) -> Column:
    text = as_column(record)
    quote_aware_count = size(split_fields(record, separator))
    return when(text.contains('"'), quote_aware_count).otherwise(
        count_occurrences(text, separator) + 1
    )


@reusable
def is_standard_line(line: ColumnOrName, separator: str) -> Column:
    """Check whether a physical line is empty or an RFC 4180 record with at least one visible character.

    The visible character ensures that no CSV reader skips the record. The line must also not start with a
    byte-order mark, which Spark's CSV reader drops from the first line of every split.
    """
    text = as_column(line)
    field_pattern = rf'(?>{_OPEN_QUOTE_PATTERN}"|[^{re.escape(separator)}"]*+)'
    is_valid_record = ~text.contains('"') | text.rlike(
        rf"\A{_record_pattern(field_pattern, separator)}\z"
    )
    is_empty_or_visible = (F.ascii(text) > ord(" ")) | ~text.rlike(r"\A[\x00- ]++\z")
    return is_valid_record & is_empty_or_visible & ~text.startswith(BYTE_ORDER_MARK)


def has_unclosed_quote(records: ColumnOrName, separator: str) -> Column:
    """Check whether any field in one or more records starts with a quote that is never closed."""
    text = as_column(records)
    closed_field_pattern = (
        rf'(?>{_OPEN_QUOTE_PATTERN}"|(?!")){_unquoted_text_pattern(separator)}'
    )
    all_closed_pattern = rf"\A{closed_field_pattern}(?:[{re.escape(separator)}\r\n]{closed_field_pattern})*+\z"
    return text.contains('"') & ~text.rlike(all_closed_pattern)


def has_too_many_fields(
    record: ColumnOrName, separator: str, max_fields: Column
) -> Column:
    """Check whether a record exceeds ``max_fields``. The separator count short-circuits parsing for most records."""
    text = as_column(record)
    return (count_occurrences(text, separator) >= max_fields) & (
        size(split_fields(text, separator)) > max_fields
    )


@reusable
def unquoted(field: ColumnOrName) -> Column:
    """Remove a field's enclosing quotes and unescape doubled quotes.

    A quoted field is matched as a run of adjacent quoted segments, with one literal quote at each boundary between two.
    """
    text = as_column(field)
    unescaped = regexp_replace(text, r'\G"([^"]*+)(?:(")(?=")|")', "$1$2")
    return when(text.startswith('"'), unescaped).otherwise(text)


@reusable
def _missing_token_literals() -> list[Column]:
    return [lit(token) for token in MISSING_TOKENS]


@reusable
def missing_to_null(value: ColumnOrName) -> Column:
    """Replace values that exactly match one of ``MISSING_TOKENS`` with null."""
    text = as_column(value)
    return when(~text.isin(_missing_token_literals()), text)


def infer_narrowest_type(
    record_count: Column,
    non_null_count: Column,
    integer_count: Column,
    numeric_count: Column,
) -> Column:
    """Infer the narrowest of bigint, double and string from a column's counts, or string if there are no records.

    A column with nulls is never bigint, because a loader without nullable integers would widen it to double.
    """
    return (
        when(record_count == 0, "string")
        .when(integer_count == record_count, "bigint")
        .when(numeric_count == non_null_count, "double")
        .otherwise("string")
    )
