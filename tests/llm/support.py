"""Test data builders and brute-force reference implementations for the training-data operators."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from careatlas.sources.tables import create_literal_table

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "score",
    "found",
    "kept",
    "class_id",
    "digest",
    "size",
    "item",
    "block",
    "weight",
    "pivot",
    "toxic",
    "draw",
    "ids",
    "length",
    "row",
    "place",
    "scope",
    "license",
    "category",
    "vector",
    "cells",
    "copies",
    "rank",
    "height",
    "body",
)


def add_clashing_columns(df: DataFrame) -> DataFrame:
    """Repartition ``df`` into two partitions and add columns whose names collide with the operators' internal ones."""
    extra_columns = {
        name: create_map(lit("not"), lit("yours"))
        for name in CLASHING_COLUMNS
        if name not in df.columns
    }
    return df.repartition(2).withColumns(extra_columns)


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return add_clashing_columns(
        create_literal_table(spark, rows, "doc_id long, text string")
    )


def random_words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices("bcdfglmnprstaeiou", k=rng.randint(2, 8)))
        for _ in range(count)
    ]


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parents = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return {node: find_root(node) for node in parents}
