"""Build training sequences from raw documents: toxicity filter, language filter, deduplication and packing.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents`` and
``labels`` tables. The three filters return rows of ``docs`` unchanged, including any extra columns, and return no
rows for empty input. Null or empty text passes the toxicity filter and is dropped by the language filter. The
near-duplicate filter keeps one copy of duplicate rows. See the underlying operators for other edge cases.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from careatlas.llm.language import drop_unidentified, fit_language_identifier
from careatlas.llm.near_duplicates import drop_near_duplicates
from careatlas.llm.packing import assemble_sequences, pack_pieces
from careatlas.llm.queries import SEQUENCE_TOKENS, build_training_pieces
from careatlas.llm.toxicity import drop_toxic, fit_toxicity_model
from careatlas.operators.skew import repartition_small_scan
from careatlas.session import build_session, materialized
from careatlas.sources.storage import save_table
from careatlas.sources.tables import read_input


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the grammar-based toxicity model fitted on the ``labels`` table."""
    return drop_toxic(
        repartition_small_scan(docs),
        fit_toxicity_model(docs, read_input(spark, sf_dir, "labels")),
    )


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language is recognized by an identifier fitted on the ``lang`` labels in ``docs``."""
    return drop_unidentified(
        repartition_small_scan(docs), fit_language_identifier(docs)
    )


def filter_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids``, their checksum, and its sequence and offset."""
    return pack_pieces(
        build_training_pieces(docs).withColumn("ids_crc32", crc32("ids")),
        SEQUENCE_TOKENS,
    )


STAGES = [
    ("toxicity", filter_toxicity),
    ("language", filter_language),
    ("near_duplicates", filter_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to shared storage before the next stage."""
    docs = read_input(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialized(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="the folder that gets a new version of the table of sequences"
    )
    args = parser.parse_args(argv)
    save_table(
        assemble_sequences(run(build_session("corpus pipeline"), args.tables)),
        args.output,
    )


if __name__ == "__main__":
    main()
