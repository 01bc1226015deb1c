"""License detection: normalize and hash text, then join to a catalog of known licenses on the digest.

Normalization follows the SPDX matching guidelines. Only built-in Spark functions are used.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bool_or,
    col,
    collect_set,
    concat,
    flatten,
    inline_outer,
    lit,
    lower,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    trim,
    unhex,
    when,
)

from careatlas.llm.license_catalog import CATEGORIES, load_builtin_licenses
from careatlas.operators.skew import lookup_join
from careatlas.session import materialized

# Maps each variant spelling to its canonical form.
_EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authoris": "authoriz",
    "copyright owner": "copyright holder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "merchantibility": "merchantability",
    "no derivatives": "noderivatives",
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
    "organis": "organiz",
    "per cent": "percent",
    "programme": "program",
    "recognis": "recogniz",
    "share alike": "sharealike",
    "sub licens": "sublicens",
    "whilst": "while",
}

_LINE_START_PATTERN = (
    r"(?m)^[^\p{L}\p{N}\r\n©(]*+"  # Indentation, bullets and comment markers.
)
_RIGHTS_RESERVED_PATTERN = r"all\s+rights\s+reserved"

# (pattern, replacement) pairs, applied in order to lowercased text.
_NORMALIZATION_RULES = (
    # Strip copyright statements, up to the end of the line or a notice on the same line.
    (
        rf"{_LINE_START_PATTERN}(?:copyright[\h:]*+(?:\(c\)|©|\d{{4}}|[\[<{{])|©|\(c\)\h*+\d{{4}})"
        rf".*?(?=$|{_RIGHTS_RESERVED_PATTERN}|(?:licen[cs]ed|released|distributed) under)",
        "",
    ),
    # Strip numbered and lettered list markers.
    (rf"{_LINE_START_PATTERN}\(?(?:\d{{1,2}}|[a-z]|[ivx]{{2,4}})[.)]\h", ""),
    # Normalize "version 3", "v3" and "3.0" to "3".
    (r"(?:\bversion|\bv\.?|(?<=gpl)v)\s*+(?=\d)|(?<=\d)\.0\b", " "),
    ("&", " and "),
    (r"[^\p{L}\p{N}]++", " "),
)

# Pre-filter substrings that normalization cannot introduce. Every license contains one; most other texts do not.
_LICENSE_KEYWORDS = (
    "licen",
    "right",
    "permi",
    "warrant",
    "released",
    "distributed",
    "available",
)


def canonicalize_text(text: Column) -> Column:
    """Normalize case, whitespace and spelling in ``text``, and strip punctuation, list markers and copyright lines."""
    text = lower(text)
    for pattern, replacement in _NORMALIZATION_RULES:
        text = regexp_replace(text, pattern, replacement)
    for variant, canonical in _EQUIVALENT_SPELLINGS.items():
        text = replace(text, lit(variant), lit(canonical))
    # Unless it stands alone, "all rights reserved" is part of the copyright statement, so strip it too.
    return regexp_replace(
        trim(text), f"^{_RIGHTS_RESERVED_PATTERN} | {_RIGHTS_RESERVED_PATTERN}", ""
    )


def _digest(canonical_text: Column) -> Column:
    return unhex(sha2(canonical_text, 256))


def _has_license_keyword(lowered: Column) -> Column:
    return reduce(or_, (lowered.contains(keyword) for keyword in _LICENSE_KEYWORDS))


def _split_passages(text: Column) -> Column:
    """Return an array of ``(scope, text)`` structs for the full text, each paragraph and each line."""

    def tag_with_scope(scope: str, parts: Column) -> Column:
        return transform(
            parts, lambda part: struct(lit(scope).alias("scope"), part.alias("text"))
        )

    paragraphs = split(text, r"\n[^\p{L}\p{N}\n]*+\n")
    lines = split(text, "\n")
    return concat(
        tag_with_scope("document", array(text)),
        tag_with_scope("paragraph", paragraphs),
        tag_with_scope("line", lines),
    )


def scan_licenses(
    documents_df: DataFrame, catalog_df: DataFrame | None = None
) -> DataFrame:
    """Detect licenses and return ``(doc_id, licenses, category, is_license_text)`` for each document id.

    ``catalog_df`` has one ``(license, category, text)`` row per text variant and defaults to ``load_builtin_licenses``.
    A license is detected when the full text (``is_license_text``), a full paragraph or a full line equals a catalog
    entry after normalization, so passing mentions and reworded licenses do not match. ``licenses`` is sorted.
    ``category`` is the most restrictive matched category, or null if nothing matches, as with null or empty text.
    Rows with the same id are treated as one document, as are all rows with a null id.
    """
    catalog_df = (
        load_builtin_licenses(documents_df.sparkSession)
        if catalog_df is None
        else catalog_df
    )
    canonical_df = materialized(
        catalog_df.select(
            "license", "category", canonicalize_text(col("text")).alias("canonical")
        )
    )
    canonical_df = canonical_df.filter("license IS NOT NULL AND canonical <> ''")
    catalog_digests_df = materialized(
        canonical_df.withColumn("digest", _digest(col("canonical")))
        .drop("canonical")
        .distinct()
    )

    # Skip normalization for passages with no license keyword. This is only safe if every catalog entry contains one.
    can_prefilter = canonical_df.filter(
        ~_has_license_keyword(col("canonical"))
    ).isEmpty()
    is_candidate = (
        _has_license_keyword if can_prefilter else lambda lowered: lowered.isNotNull()
    )
    candidate_texts = F.filter(array(lower(col("text").cast("string"))), is_candidate)
    candidate_passages = F.filter(
        flatten(transform(candidate_texts, _split_passages)),
        lambda passage: is_candidate(passage["text"]),
    )
    passages_df = documents_df.select("doc_id", inline_outer(candidate_passages))
    passage_digests_df = materialized(
        passages_df.select(
            "doc_id", "scope", _digest(canonicalize_text(col("text"))).alias("digest")
        )
    )

    category = col("category")
    precedence = array_position(
        lit(list(CATEGORIES)),
        when(category.isin(*CATEGORIES), category).otherwise("other"),
    )
    is_match = col("license").isNotNull()
    return (
        lookup_join(passage_digests_df, catalog_digests_df, ["digest"], "left")
        .groupBy("doc_id")
        .agg(
            sort_array(collect_set("license")).alias("licenses"),
            F.max(when(is_match, struct(precedence, category)))["category"].alias(
                "category"
            ),
            bool_or(is_match & (col("scope") == "document")).alias("is_license_text"),
        )
    )
