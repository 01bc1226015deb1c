"""Queries that run the operators with production settings, as ``(spark, data_dir)`` functions over Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, length

from careatlas.llm.byte_bpe import Vocabulary, encode_documents
from careatlas.llm.chat import ChatTemplate, format_conversations
from careatlas.llm.embedding_duplicates import find_embedding_components
from careatlas.llm.language import fit_language_identifier, identify_languages
from careatlas.llm.licenses import scan_licenses
from careatlas.llm.near_duplicates import find_near_duplicate_classes
from careatlas.llm.packing import chunk_documents, pack_pieces
from careatlas.llm.sharding import assign_shards
from careatlas.llm.top_k import quantize_embeddings, find_top_inner_products
from careatlas.llm.toxicity import fit_toxicity_model, score_toxicity
from careatlas.operators.skew import repartition_small_scan
from careatlas.sources.tables import read_input

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2


def _is_in_fold(fold: int, n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds == fold


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on three quarters of them and holding out the rest for evaluation."""
    documents = read_input(spark, data_dir, "documents")
    is_held_out = _is_in_fold(2, 4)
    predictions = identify_languages(
        repartition_small_scan(documents),
        fit_language_identifier(documents.filter(~is_held_out)),
    )
    return predictions.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def balanced_shards(spark: SparkSession, data_dir: str, n_shards: int = 8) -> DataFrame:
    """Assign each document a shard and slot.

    Shards are balanced by byte size, so ``grown_shard`` (the assignment after adding a shard) is undefined and null.
    """
    assignments = assign_shards(read_input(spark, data_dir, "documents"), n_shards)
    return assignments.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's class of exact and near duplicates, and whether deduplication keeps it."""
    return find_near_duplicate_classes(read_input(spark, data_dir, "documents")).drop(
        "n_rows"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the top ``k`` neighbours of every fiftieth vector by inner product, after quantising to steps of 1/256."""
    vectors = quantize_embeddings(read_input(spark, data_dir, "embeddings"), scale=256)
    return find_top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k)


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT asking.vec_id AS query_id, offered.vec_id, list_inner_product(asking.vector, offered.vector)::BIGINT AS score
    FROM vectors asking JOIN vectors offered ON asking.vec_id <> offered.vec_id
    WHERE asking.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
"""


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, training on two thirds of the labels and holding out the rest for evaluation."""
    documents = read_input(spark, data_dir, "documents")
    is_held_out = _is_in_fold(1, 3)
    model = fit_toxicity_model(
        documents, read_input(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = col("rejected").cast("int").alias("predicted")
    scored = score_toxicity(repartition_small_scan(documents), model)
    return scored.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted,
        "evidence",
        "worst_clause",
    )


def near_duplicate_embeddings(
    spark: SparkSession, data_dir: str, threshold: float = 0.93
) -> DataFrame:
    """Return each vector's near-duplicate count within its label, its connected component, and whether it is kept."""
    return find_embedding_components(
        read_input(spark, data_dir, "embeddings"), threshold
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, digests of its token ids and decoded bytes, and covered character count."""
    vocabulary = Vocabulary.load("byte_bpe_50k.tiktoken", tokenizer_dir)
    documents = repartition_small_scan(read_input(spark, data_dir, "documents"))
    return encode_documents(documents, vocabulary, decode_again=True).selectExpr(
        "doc_id",
        "CAST(size(ids) AS LONG) AS n_tokens",
        "sha2(array_join(CAST(ids AS ARRAY<STRING>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "coalesce(try_element_at(ends, -1), 0) AS covered_chars",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect known licences and notices in each document."""
    return scan_licenses(
        repartition_small_scan(read_input(spark, data_dir, "documents"))
    )


def build_training_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenise ``documents`` and split them into pieces that fit in a training sequence."""
    vocabulary = Vocabulary.load("byte_bpe_50k.json", tokenizer_dir)
    return chunk_documents(
        repartition_small_scan(documents),
        vocabulary,
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT_ID,
    )


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequence and offset of each document piece, with a checksum in place of its token ids."""
    pieces = build_training_pieces(
        read_input(spark, data_dir, "documents"), tokenizer_dir
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def compute_conversation_digests(
    conversations: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format ``conversations``, parse the turns and the text under the loss mask back out, and return their digests."""
    parsed = format_conversations(conversations, template).select(
        "conv_id",
        template.turns("formatted").alias("turns"),
        concat_ws("", template.masked_texts("formatted", "loss_spans")).alias(
            "loss_text"
        ),
        length("formatted").cast("long").alias("formatted_chars"),
    )
    return parsed.selectExpr(
        "conv_id",
        "CAST(size(turns) AS LONG) AS n_turns",
        r"sha2(concat_ws('', transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n'))), 256) AS turns_sha256",
        "CAST(length(loss_text) AS LONG) AS loss_chars",
        "sha2(loss_text, 256) AS loss_sha256",
        "formatted_chars",
    )
