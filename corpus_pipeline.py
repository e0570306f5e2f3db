"""Prepare raw documents for training: language identification, deduplication, redaction and sequence packing.

Each stage takes ``(spark, docs, sf_dir)`` and consumes the previous stage's output. All but the last preserve the
input columns, including any extra ones. Empty input produces empty output. Stages that run Python code cap the
session's Arrow batch size, unless the session already configures its own limit.
"""

from pyspark.sql import DataFrame, SparkSession

from pixeltwin.llm.exact_dedup import drop_exact_duplicates
from pixeltwin.llm.language_id import drop_unidentified, train_language_identifier
from pixeltwin.llm.near_dedup import drop_near_duplicates
from pixeltwin.llm.queries import pack_for_training, read_corpus_table
from pixeltwin.llm.secret_scan import redact_secrets
from pixeltwin.llm.texts import limit_arrow_batches
from pixeltwin.runtime import new_scratch_path


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the labelled rows and drop the texts it rejects, including null and empty ones."""
    limit_arrow_batches(spark)
    return drop_unidentified(docs, train_language_identifier(docs))


def keep_one_per_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the smallest id. Duplicate rows are kept once."""
    return drop_exact_duplicates(docs)


def keep_one_per_similar_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster. Duplicate rows are kept once."""
    limit_arrow_batches(spark)
    return drop_near_duplicates(docs)


def mask_live_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials that appear to be live and update ``n_chars`` for the affected texts. No rows are dropped."""
    limit_arrow_batches(spark)
    return redact_secrets(docs, length_col="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each document and return its chunks with their ids and positions in the training sequences."""
    limit_arrow_batches(spark)
    return pack_for_training(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", keep_one_per_text),
    ("near_dedup", keep_one_per_similar_class),
    ("secret_scan", mask_live_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a dataset's ``documents`` table, materialising each result in shared scratch storage."""
    docs = read_corpus_table(spark, sf_dir)
    scratch_path = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_path}/{name}")
        docs = spark.read.parquet(f"{scratch_path}/{name}")
    return docs
