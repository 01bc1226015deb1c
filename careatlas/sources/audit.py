"""Audit extract files in place: existence, size, line count and MD5 checksum."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from careatlas.functions.delimited import BYTE_ORDER_MARK
from careatlas.operators.landing import audit_status
from careatlas.schemas import Source
from careatlas.session import SPARK_ERRORS, clone_session, ship_package
from careatlas.sources.delimited import DelimitedFiles
from careatlas.sources.records import FileStats, read_raw_lines, filter_by_files
from careatlas.sources.tables import create_literal_table

log = logging.getLogger(__name__)

_FILE_SCHEMA = (
    "source string, path string, nb_bytes long, md5 string, nb_rows long, error string"
)

# These settings make a scan read each file in its own task, without splitting it.
_ONE_FILE_PER_TASK = dict.fromkeys(
    ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"), "8t"
)

_COMPRESSED_SUFFIXES = (".gz", ".bz2")
# Maximum size of a file that a task loads fully into memory.
_WHOLE_FILE_BYTES = 128 * 1024**2


def measure_extracts(
    spark: SparkSession, extracts: Mapping[Source, DelimitedFiles]
) -> DataFrame:
    """Return the size, line count (excluding the header) and MD5 of each source's non-empty files.

    If hashing fails for a source, its files have a null MD5 and the failure message in ``error``.
    """
    rows = []
    for source, extract in extracts.items():
        try:
            digests, error = file_digests(extract), None
        except SPARK_ERRORS as exc:
            log.warning("the %s extract could not be hashed: %s", source.name, exc)
            digests, error = {}, str(exc)
        for file in extract.files or ():
            rows.append(
                (
                    source.name,
                    file.uri,
                    file.nb_bytes,
                    digests.get(file.uri),
                    file.nb_lines - 1,
                    error,
                )
            )
    return create_literal_table(spark, rows, _FILE_SCHEMA)


def audit_extracts(
    spark: SparkSession,
    extracts: Mapping[Source, DelimitedFiles],
    min_rows: Mapping[Source, int],
) -> DataFrame:
    """Return the total size, line count (excluding headers) and audit ``status`` of each source."""

    def compute_totals(extract: DelimitedFiles) -> tuple[int | None, int | None]:
        if extract.files is None:
            return None, None
        return sum(file.nb_bytes for file in extract.files), sum(
            file.nb_lines - 1 for file in extract.files
        )

    rows = [
        (source.name, min_rows.get(source, 0), *compute_totals(extract))
        for source, extract in extracts.items()
    ]
    metrics_df = create_literal_table(
        spark, rows, "source string, min_rows long, nb_bytes long, nb_rows long"
    )
    return metrics_df.withColumn("status", audit_status())


def file_digests(extract: DelimitedFiles) -> dict[str, str]:
    """Return the MD5 of each file's raw bytes, keyed by URI."""
    compressed_files, other_files = [], []
    for file in extract.files or ():
        is_small_compressed = (
            file.uri.endswith(_COMPRESSED_SUFFIXES)
            and file.nb_bytes <= _WHOLE_FILE_BYTES
        )
        (compressed_files if is_small_compressed else other_files).append(file)
    return _compute_whole_file_digests(
        extract, compressed_files
    ) | _compute_streaming_digests(extract, other_files)


def _compute_whole_file_digests(
    extract: DelimitedFiles, files: Sequence[FileStats]
) -> dict[str, str]:
    """Hash compressed files in memory, since their raw bytes cannot be rebuilt from the decompressed lines."""
    if not files:
        return {}
    binary_df = filter_by_files(
        extract.spark.read.format("binaryFile").load(extract.path), files
    )
    return dict(binary_df.selectExpr("_metadata.file_path", "md5(content)").collect())


def _compute_streaming_digests(
    extract: DelimitedFiles, files: Sequence[FileStats]
) -> dict[str, str]:
    """Incrementally hash uncompressed files of any size.

    Spark's ``md5`` needs the whole file in memory, and Python cannot open it with Spark's file systems and credentials.
    Instead, Spark reads each file line by line, in one task since MD5 is sequential, and Python hashes the batches.
    """
    if not files:
        return {}
    ship_package(extract.spark)
    lines_df = read_raw_lines(
        clone_session(extract.spark, _ONE_FILE_PER_TASK), extract.path, files
    )
    content_df = lines_df.selectExpr(
        "file_path", "file_size", "binary(concat(value, line_end)) AS content"
    )
    return dict(
        content_df.mapInArrow(
            _hash_file_batches, "file_path string, md5 string"
        ).collect()
    )


def _iter_file_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, int], bytes]]:
    """Yield ``((file_path, file_size), content)`` for each run of lines from the same file within a batch."""
    for batch in batches:
        start = 0
        for stop in pc.run_end_encode(batch["file_path"]).run_ends.to_pylist():
            file_key = (
                batch["file_path"][start].as_py(),
                batch["file_size"][start].as_py(),
            )
            yield file_key, b"".join(
                batch["content"][start:stop].to_numpy(zero_copy_only=False)
            )
            start = stop


def _hash_file_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each file's MD5. The line reader hides any BOM and trailing newline, so infer both from the file size."""
    for (uri, size), chunks in groupby(
        _iter_file_chunks(batches), key=lambda chunk: chunk[0]
    ):
        digests = {
            len(bom): hashlib.md5(bom, usedforsecurity=False)
            for bom in (b"", BYTE_ORDER_MARK.encode())
        }
        hashed_bytes, last_byte = 0, b""
        for _, content in chunks:
            data, last_byte = last_byte + content[:-1], content[-1:]
            hashed_bytes += len(data)
            for digest in digests.values():
                digest.update(data)

        candidates = {
            bom_len + len(eol): (digest, eol)
            for bom_len, digest in digests.items()
            for eol in (b"", last_byte)
        }
        if size - hashed_bytes not in candidates:
            raise ValueError(
                f"the lines of {uri} do not add up to its size: it is compressed or has changed"
            )
        digest, eol = candidates[size - hashed_bytes]
        digest.update(eol)
        yield pa.record_batch({"file_path": [uri], "md5": [digest.hexdigest()]})
