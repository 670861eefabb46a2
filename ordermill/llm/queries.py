"""Queries that run the operators on a dataset directory, with each input at ``<name>.parquet``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.byte_bpe import encode_texts
from ordermill.llm.jaccard_join import find_near_duplicate_groups
from ordermill.llm.kneser_ney import score_documents, train_language_model
from ordermill.llm.language_id import identify_languages, train_profiles
from ordermill.llm.packing import pack_documents, explode_pieces
from ordermill.llm.quality_classifier import score_quality, train_quality_model
from ordermill.llm.quality_rules import apply_quality_rules, fit_log_ratios
from ordermill.llm.sharding import shuffle_into_shards, write_shards
from ordermill.llm.tokens import resolve_tokenizer_path
from ordermill.llm.top_k import quantize, top_k_search
from ordermill.operators.joins import filter_by_ids
from ordermill.sources.dataset import table_path
from ordermill.storage.folders import create_scratch_folder

# The vocabulary files, and the end-of-document token id used for packing.
PACKING_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
END_ID = 1
N_SHARDS = 16


def read_input(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read an input table: ``documents``, ``labels``, ``embeddings`` or ``conversations``."""
    return spark.read.parquet(table_path(sf_dir, name))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train the quality classifier and score each document, holding out a fifth of the labels."""
    documents = read_input(spark, sf_dir, "documents")
    held_out = _assign_fold(5) == 0
    model = train_quality_model(
        documents, read_input(spark, sf_dir, "labels").where(~held_out)
    )
    return score_quality(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        F.col("kept").cast("int").alias("predicted"),
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the quality rules to each document, using those labelled 1 as the trusted corpus."""
    documents = read_input(spark, sf_dir, "documents")
    trusted_ids = (
        read_input(spark, sf_dir, "labels").where("quality = 1").select("doc_id")
    )
    log_ratios = fit_log_ratios(filter_by_ids(documents, trusted_ids), documents)
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    scored = apply_quality_rules(documents, log_ratios)
    return scored.select("doc_id", *count_cols, "base_failed", "kept", "log_ratio")


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's placement and checksum."""
    return pack_with_checksums(read_input(spark, sf_dir, "documents")).drop("token_ids")


def pack_with_checksums(documents: DataFrame) -> DataFrame:
    """Pack documents and return each piece's placement, token ids and their CRC-32 checksum."""
    pieces = explode_pieces(
        pack_documents(documents, resolve_tokenizer_path(PACKING_TOKENIZER), END_ID)
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding a third of the documents out of training."""
    documents = read_input(spark, sf_dir, "documents")
    held_out = _assign_fold(3) == 1
    predictions = identify_languages(
        documents, train_profiles(documents.where(~held_out))
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
    )


def shuffled_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the documents as shuffled shards balanced by row count, and list the written rows."""
    shuffled = shuffle_into_shards(read_input(spark, sf_dir, "documents"), N_SHARDS)
    return write_shards(
        shuffled, (create_scratch_folder(spark) / "shards").path
    ).selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 1L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of every 100th embedding by quantized inner product."""
    embeddings = read_input(spark, sf_dir, "embeddings")
    vectors = embeddings.withColumn("embedding", quantize(F.col("embedding")))
    return top_k_search(vectors.where("vec_id % 100 = 0"), vectors, k=10)


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each document's near-duplicate group (five-word shingles, Jaccard similarity >= 0.8)."""
    return find_near_duplicate_groups(read_input(spark, sf_dir, "documents"))


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each document, and return digests of its token ids and decoded bytes."""
    texts = read_input(spark, sf_dir, "documents").select("doc_id", "text")
    return encode_texts(
        texts, resolve_tokenizer_path(BYTE_RANKS), round_trip=True
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(concat_ws(',', cast(token_ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's likelihood under a trigram model, holding a tenth out of training."""
    documents = read_input(spark, sf_dir, "documents")
    held_out = _assign_fold(10) == 0
    model = train_language_model(documents.where(~held_out))
    return score_documents(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
