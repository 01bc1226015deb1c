"""Read and write delimited UTF-8 files with headers, following the parsing rules of ``functions.delimited``.

A path may be a file or a directory. Parsing never depends on file size, and each file is read with one task per split.
Spark's CSV reader is used when every line of a file is known to parse by those rules; other files fall back to
``sources.records``.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, min_by
from pyspark.sql.types import StructType

from careatlas.functions import delimited
from careatlas.functions.numbers import is_plain_integer, number, whole_number
from careatlas.operators.relational import union_all
from careatlas.operators.skew import lookup_join
from careatlas.schemas import MissingColumnsError, text_schema
from careatlas.sources import records
from careatlas.sources.records import FileStats
from careatlas.sources.tables import create_literal_table

log = logging.getLogger(__name__)

_CSV_OPTIONS = {
    "escape": '"',
    # The default is NUL, which would strip NUL characters from quoted fields.
    "charToEscapeQuoteEscaping": '"',
}
_PARSERS_BY_TYPE = {"string": col, "double": number, "bigint": whole_number}


class FileScan(NamedTuple):
    """Scan result: ``rows`` holds the accepted files' records; ``rejected`` maps each rejected URI to a reason."""

    rows: DataFrame
    rejected: dict[str, str]


class _ValidatedFile(NamedTuple):
    """A file, its rejection reason if any, and a reader that returns its fields as ``_0``, ``_1``, ..."""

    file: FileStats
    fault: str | None
    read: Callable[[Sequence[FileStats], int], DataFrame]


@dataclass(frozen=True)
class DelimitedFiles:
    """The files under a path, profiled in a single pass. ``files`` is ``None`` if the path does not exist."""

    spark: SparkSession
    path: str
    separator: str
    files: list[FileStats] | None

    @classmethod
    def inspect(cls, spark: SparkSession, path: str, separator: str) -> DelimitedFiles:
        try:
            return cls(
                spark, path, separator, records.inspect_files(spark, path, separator)
            )
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return cls(spark, path, separator, None)

    def scan(self, required: Sequence[str] = ()) -> FileScan:
        """Read all columns as untrimmed strings, matched by name across files. Missing columns and values are null.

        A file is rejected with a warning if it has an unclosed quote, has a record with more fields than its header,
        or is missing a ``required`` column. Raises an error if no valid file remains.
        """
        if self.files is None:
            raise FileNotFoundError(f"there is no file at {self.path}")
        file_groups = defaultdict(list)
        rejected = {}
        missing_columns = []
        for file, reason, read in [*self._tidy_files(), *self._untidy_files()]:
            missing = [name for name in required if name not in file.header]
            if missing and not reason:
                reason = f"missing_column_{missing[0]}"
                missing_columns = missing
            if reason:
                log.warning("rejecting %s: %s", file.uri, reason)
                rejected[file.uri] = reason
            else:
                file_groups[read, tuple(file.header)].append(file)

        if not file_groups and missing_columns:
            raise MissingColumnsError(self.path, missing_columns)
        if not file_groups:
            raise ValueError(
                f"{self.path} has no usable file: {min(rejected.values(), default='no_header')}"
            )
        dfs = (
            read(files, len(header)).toDF(*_sanitize_column_names(header))
            for (read, header), files in file_groups.items()
        )
        df = union_all(dfs)
        return FileScan(
            df.withColumns(
                {name: delimited.missing_to_null(name) for name in df.columns}
            ),
            rejected,
        )

    def _tidy_files(self) -> list[_ValidatedFile]:
        def read(files: Sequence[FileStats], num_columns: int) -> DataFrame:
            schema = text_schema(f"_{position}" for position in range(num_columns))

            def scan(session: SparkSession) -> DataFrame:
                reader = session.read.options(**_CSV_OPTIONS)
                return records.filter_by_files(
                    reader.csv(self.path, schema, self.separator, header=True), files
                )

            return records.scan_with_fixed_splits(self.spark, files, scan)

        return [
            _ValidatedFile(file, _get_rejection_reason(file), read)
            for file in self.files
            if file.is_tidy
        ]

    def _untidy_files(self) -> list[_ValidatedFile]:
        nonstandard_files = [file for file in self.files if not file.is_tidy]
        if not nonstandard_files:
            return []
        records_df = records.read_multiline_records(
            self.spark, self.path, self.separator, nonstandard_files
        )
        summary_df = records_df.groupBy("file_path").agg(
            F.min("place").alias("header_place"),
            delimited.field_values(min_by("record", "place"), self.separator).alias(
                "header"
            ),
            records.most_fields("record", self.separator).alias("most_fields"),
        )
        summaries = {row.file_path: row for row in summary_df.collect()}

        def read(files: Sequence[FileStats], num_columns: int) -> DataFrame:
            headers_df = create_literal_table(
                self.spark,
                [summaries[file.uri][:2] for file in files],
                summary_df.schema[:2],
            )
            data_df = lookup_join(records_df, headers_df, ["file_path"]).filter(
                "place <> header_place"
            )
            fields_df = data_df.select(
                delimited.split_fields("record", self.separator).alias("fields")
            )
            quoted_df = fields_df.selectExpr(
                *(
                    f"get(fields, {position}) AS _{position}"
                    for position in range(num_columns)
                )
            )
            return quoted_df.select(*map(delimited.unquoted, quoted_df.columns))

        def validate_file(file: FileStats) -> _ValidatedFile:
            summary = summaries.get(file.uri)
            if summary is None or summary.header is None:
                return _ValidatedFile(
                    file, "no_header" if summary is None else "unclosed_quote", read
                )
            file = file._replace(header=summary.header, most_fields=summary.most_fields)
            return _ValidatedFile(file, _get_rejection_reason(file), read)

        return list(map(validate_file, nonstandard_files))


def _get_rejection_reason(file: FileStats) -> str | None:
    return "too_many_fields" if file.most_fields > len(file.header) else None


def _sanitize_column_names(header: Sequence[str]) -> list[str]:
    """Return the header's column names, replacing duplicate or invalid ones with positional names.

    Registry column names are lowercase. Others are treated as invalid, since Spark does not distinguish ``DEP``
    from ``dep``.
    """
    names: list[str] = []
    for position, name in enumerate(header):
        is_valid = name.isidentifier() and name == name.lower() and name not in names
        names.append(name if is_valid else f"_column_{position}")
    return names


def read_delimited(spark: SparkSession, path: str, separator: str) -> DataFrame:
    """Read the valid files with all columns as strings; see ``DelimitedFiles.scan``."""
    return DelimitedFiles.inspect(spark, path, separator).scan().rows


def read_inferred(
    spark: SparkSession, path: str, separator: str, text_positions: Sequence[int] = ()
) -> DataFrame:
    """Read a file, inferring each column's type as the narrowest of bigint, double and string that fits its values.

    Columns at ``text_positions`` (zero-based) remain strings, to preserve leading zeros in codes. A column with nulls
    is never inferred as bigint.
    """
    df = read_delimited(spark, path, separator)

    def infer_type(name: str) -> Column:
        integer_count = count_if(is_plain_integer(name))
        numeric_count = count(number(name))
        return delimited.infer_narrowest_type(
            count("*"), count(name), integer_count, numeric_count
        )

    inferred_types = df.agg(*map(infer_type, df.columns)).first()
    dtypes = (
        "string" if position in text_positions else dtype
        for position, dtype in enumerate(inferred_types)
    )
    return df.select(
        *(
            _PARSERS_BY_TYPE[dtype](name).alias(name)
            for name, dtype in zip(df.columns, dtypes)
        )
    )


def read_typed(
    spark: SparkSession, path: str, schema: StructType, separator: str = ","
) -> DataFrame:
    """Read the columns present in ``write_delimited`` output, parsing those that ``schema`` declares numeric.

    Any rejected file raises an error, since skipping it would silently return an incomplete table.
    """
    df, rejected = DelimitedFiles.inspect(spark, path, separator).scan()
    if rejected:
        raise ValueError(
            f"{path} has {len(rejected)} unreadable file(s), such as {min(rejected)}"
        )
    dtypes = {field.name: field.dataType.simpleString() for field in schema}
    return df.select(
        *(
            _PARSERS_BY_TYPE[dtypes.get(name, "string")](name).alias(name)
            for name in df.columns
        )
    )


def write_delimited(
    rows: DataFrame,
    path: str,
    separator: str = ",",
    rows_per_file: int = 250_000,
    compression: str | None = None,
) -> None:
    """Write files with headers to a new directory, each small enough for any tool. Nulls become empty fields."""
    rows.write.option("maxRecordsPerFile", rows_per_file).csv(
        path,
        compression=compression,
        sep=separator,
        header=True,
        escape='"',
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
