"""Nationwide record linkage queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from careatlas.operators import linkage
from careatlas.queries import sql_fragments as sql
from careatlas.registry import Curation
from careatlas.schemas import FACILITIES
from careatlas.sources.tables import read_input

_COMMUNE_KEY = f"({sql.normalize_department('departement')} || {sql.normalize_commune_number('commune')})"


def resolve_former_communes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the current commune of facilities with an obsolete commune key by following merger chains."""
    curation = Curation.from_parquet(spark, data_dir)
    commune_codes_df = read_input(spark, data_dir, "commune_codes")
    return linkage.resolve_former_communes(
        curation.extract(FACILITIES), curation.communes, commune_codes_df
    )


RESOLVE_FORMER_COMMUNES_SQL = f"""
    WITH RECURSIVE listed AS (
        SELECT {sql.zero_pad("code_insee", 5)} AS code FROM raw_communes WHERE code_insee IS NOT NULL
    ), stranded AS (
        SELECT DISTINCT {sql.PADDED_ID} AS nofinesset, {_COMMUNE_KEY} AS code_insee FROM raw_facilities
        WHERE nofinesset IS NOT NULL AND code_insee IS NOT NULL AND code_insee NOT IN (FROM listed)
    ), parents AS (
        SELECT code, min(parent) AS parent
        FROM (SELECT {sql.zero_pad("com", 5)} AS code, {sql.zero_pad("comparent", 5)} AS parent FROM commune_codes)
        WHERE parent <> code GROUP BY code
    ), walks (code_insee, code, visited) AS (
        SELECT DISTINCT code_insee, code_insee, [code_insee] FROM stranded
        UNION ALL
        SELECT code_insee, parent, list_append(visited, parent) FROM walks JOIN parents USING (code)
        WHERE code NOT IN (FROM listed) AND NOT list_contains(visited, parent)
    )
    SELECT nofinesset, code_insee, code AS current_code, (len(visited) - 1)::INTEGER AS hops
    FROM stranded LEFT JOIN (FROM walks WHERE code IN (FROM listed)) USING (code_insee)"""


def cluster_duplicate_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster facility ids that refer to the same site, matching on SIRET or on commune, name and street."""
    return linkage.find_duplicate_clusters(
        read_input(spark, data_dir, "raw_facilities")
    )


CLUSTER_DUPLICATE_FACILITIES_SQL = f"""
    WITH RECURSIVE records AS (
        SELECT {sql.PADDED_ID} AS id, if(siret SIMILAR TO '[0-9]{{14}}', siret, NULL) AS business,
            {_COMMUNE_KEY} AS place, nullif({sql.normalize_text("rs")}, '') AS name,
            nullif({sql.normalize_text("voie")}, '') AS street
        FROM raw_facilities WHERE nofinesset IS NOT NULL
    ), links AS (
        SELECT a.id AS reached, b.id AS onward FROM records a JOIN records b USING (business)
        UNION SELECT a.id, b.id FROM records a JOIN records b USING (place, name, street)
    ), closure (id, reached) AS (
        SELECT id, id FROM records UNION SELECT id, onward FROM closure JOIN links USING (reached)
    )
    SELECT id AS nofinesset, min(reached) AS cluster_id, count(DISTINCT reached) AS cluster_size
    FROM closure GROUP BY id"""
