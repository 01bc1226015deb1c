"""Zero-padding for identifiers whose leading zeros were dropped by a spreadsheet."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, length, lpad, rpad, substring, when

from careatlas.functions.columns import ColumnOrName, as_column, reusable
from careatlas.functions.text import stripped

ID_WIDTH = 9
DEPARTMENT_WIDTH = 2
COMMUNE_NUMBER_WIDTH = 3
COMMUNE_KEY_WIDTH = DEPARTMENT_WIDTH + COMMUNE_NUMBER_WIDTH


@reusable
def padded(column: ColumnOrName, width: int) -> Column:
    """Left-pad with zeros to ``width``, after any leading sign. Unlike ``lpad``, this never truncates."""
    text = as_column(column).cast("string")
    first_char = substring(text, 1, 1)
    rest = substring(text, 2, width)
    return (
        when(length(text) >= width, text)
        .when(first_char.isin("+", "-"), concat(first_char, lpad(rest, width - 1, "0")))
        .otherwise(lpad(text, width, "0"))
    )


def pad_id(column: ColumnOrName) -> Column:
    """Zero-pad a facility or legal entity ID to its full width."""
    return padded(column, ID_WIDTH)


def pad_commune_key(column: ColumnOrName) -> Column:
    """Zero-pad a commune key to its full width."""
    return padded(column, COMMUNE_KEY_WIDTH)


@reusable
def department_code(column: ColumnOrName) -> Column:
    """Trim, zero-pad and truncate a code to two characters: ``9`` becomes ``09`` and ``971`` becomes ``97``."""
    code = stripped(column)
    # Truncation by ``lpad`` is intended here. Only a bare sign is padded on the right.
    return when(code.isin("+", "-"), rpad(code, DEPARTMENT_WIDTH, "0")).otherwise(
        lpad(code, DEPARTMENT_WIDTH, "0")
    )


def extract_department_code(commune_key: ColumnOrName) -> Column:
    """Return the department prefix of a commune key."""
    return substring(commune_key, 1, DEPARTMENT_WIDTH)
