"""The operators applied to the tables of a corpus folder, with production settings.

Each function reads ``<folder>/<table>.parquet`` and returns one result table.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.llm import quality, surrogates, toxicity, warc
from tunelake.llm.columns import held_out
from tunelake.llm.embedding_dedup import near_duplicate_embeddings
from tunelake.llm.neighbors import nearest_neighbors
from tunelake.llm.packing import pack_documents
from tunelake.llm.resampling import importance_ranks
from tunelake.llm.sentencepiece_codec import decode_documents, encode_documents
from tunelake.llm.simhash import near_duplicate_groups
from tunelake.llm.token_counts import token_counts
from tunelake.llm.token_files import read_token_files, with_start, write_token_files
from tunelake.llm.vector_codes import codebook_digest, compress_vectors
from tunelake.llm.vocabulary import tokenizer_path
from tunelake.session import broadcast_if_small, new_run_dir
from tunelake.sources.tables import table_path

#: Tokens that a model reads at once; longer documents are marked.
TOKEN_LIMIT = 512


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table))


def surrogate_key() -> bytes:
    """The secret key in SURROGATE_KEY; without it, a new random one, so that no other run gives the same surrogates."""
    return os.environ.get("SURROGATE_KEY", "").encode("utf-8") or secrets.token_bytes(32)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; rows of the held-out fold show how well the classifier does."""
    docs = _read(spark, folder, "documents")
    scores = toxicity.toxicity_scores(docs, toxicity.fit_ngram_model(docs, _read(spark, folder, "labels")))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(_read(spark, folder, "documents"), words=3, radius=3)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the token limit."""
    counts = token_counts(_read(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; rows of the held-out fold show how well the field does."""
    docs = _read(spark, folder, "documents")
    scores = quality.quality_scores(docs, quality.fit_line_field(docs, _read(spark, folder, "labels")))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("quality").alias("score"),
                         (F.col("quality") >= 0.3).cast("int").alias("predicted"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives and report what the archives hold."""
    archives = warc.archive_folder(spark)
    index = warc.write_archives(_read(spark, folder, "pages"), archives)
    return warc.read_records(index, archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences of 2,048 ids: where each piece of each document goes."""
    return pack_documents(_read(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"))


def embedding_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    data = _read(spark, folder, "embeddings")
    return nearest_neighbors(data, data.where("vec_id % 100 = 0"), k=10)


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors with a cosine of 0.9 or more, as link counts and components."""
    return near_duplicate_embeddings(_read(spark, folder, "embeddings"), threshold=0.9)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, and whether decoding them gives its text back."""
    docs = _read(spark, folder, "documents")
    vocabulary = tokenizer_path("piece_bpe_32k.model")
    encoded = encode_documents(docs, vocabulary)
    decoded = decode_documents(encoded.withColumn("n_pieces", F.size("ids")), vocabulary)
    return decoded.select("doc_id", "ids", "n_pieces", F.length("text").alias("decoded_chars"), F.crc32("text").alias("decoded_crc32"))


def document_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced, and the kinds of what was replaced."""
    return surrogates.replace_entities(_read(spark, folder, "documents").select("doc_id", "text"), surrogate_key())


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector as a code of four bytes, with its error and that of all vectors of its label."""
    codes, books = compress_vectors(_read(spark, folder, "embeddings"), keep=("label",))
    path = new_run_dir(spark, "vector-codes")
    codes.write.parquet(path)
    codes = spark.read.parquet(path)
    totals = broadcast_if_small(codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), 1_000_000)
    return codes.join(totals, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The tenth of all documents that resembles the benchmark texts most, with every document's weight."""
    return importance_ranks(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"), percent=10)


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of all documents to token files and report what the files hold."""
    files = new_run_dir(spark, "token-files")
    index = write_token_files(_read(spark, folder, "documents"), files, tokenizer_path("byte_bpe_50k.json"), end_id=2)
    stored = read_token_files(with_start(index), files)
    return stored.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
