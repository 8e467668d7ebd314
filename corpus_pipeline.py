"""From raw documents to training sequences.

Each stage takes ``(spark, docs, folder)`` and returns a table that is written
and read again as the next stage's ``docs``. ``folder`` holds the corpus tables;
the filters learn from its ``labels``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.llm import quality, surrogates, toxicity
from tunelake.llm.packing import pack_documents
from tunelake.llm.queries import surrogate_key
from tunelake.llm.simhash import near_duplicate_groups
from tunelake.llm.vocabulary import tokenizer_path
from tunelake.session import new_run_dir
from tunelake.sources.tables import table_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _training_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return spark.read.parquet(table_path(folder, "documents")), spark.read.parquet(table_path(folder, "labels"))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents with a toxicity below one half."""
    model = toxicity.fit_ngram_model(*_training_tables(spark, folder))
    return toxicity.keep_clean(docs.select(COLUMNS), model, below=0.5)


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents with a quality of at least 0.3."""
    field = quality.fit_line_field(*_training_tables(spark, folder))
    return quality.keep_good(docs.select(COLUMNS), field, least=0.3)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each near-duplicate group: the one with the smallest id, then text digest.

    Rows without an id come after all others, so one of them is kept only if
    its group has no ids.
    """
    docs = docs.select(COLUMNS).withColumn("row", F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("digest")))
    groups = near_duplicate_groups(docs.select(F.col("row").alias("doc_id"), "text"), words=3, radius=3)
    kept = groups.where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias("row")).distinct()
    return docs.join(kept, "row", "left_semi").dropDuplicates(["row"]).select(COLUMNS)


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data and credentials by surrogates."""
    clean = surrogates.replace_entities(docs.select(COLUMNS), surrogate_key())
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into sequences of 2,048 ids; every piece carries its ids.

    ``tunelake.llm.packing.sequences`` joins the pieces of each sequence.
    """
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("personal data", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; every stage's table is kept in the shared folder."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    written = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{written}/{number}")
        docs = spark.read.parquet(f"{written}/{number}")
    return docs
