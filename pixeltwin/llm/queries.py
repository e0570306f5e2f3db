"""Queries that run each corpus operator on a full table from a dataset directory, with production parameters.

The ``..._SQL`` constants are brute-force DuckDB reference queries that the tests compare results against.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pixeltwin.llm import bpe, spans
from pixeltwin.llm.block_search import find_nearest_neighbours
from pixeltwin.llm.exact_dedup import find_exact_duplicate_groups
from pixeltwin.llm.language_id import identify_languages, train_language_identifier
from pixeltwin.llm.language_model import score_documents
from pixeltwin.llm.near_dedup import find_near_duplicate_clusters
from pixeltwin.llm.packing import pack_documents
from pixeltwin.llm.pii import detect_pii
from pixeltwin.llm.secret_scan import scan_secrets
from pixeltwin.llm.toxicity import score_toxicity, train_toxicity_model
from pixeltwin.sources.tables import table_path


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _is_held_out(n_folds: int, fold: int) -> Column:
    return (
        (F.crc32(F.col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def _span_summary(spans_col: str, *base_kinds: str) -> list[Column]:
    counts = [
        F.size(spans.filter_spans_by_kind(spans_col, kind))
        .cast("long")
        .alias(f"n_{kind}")
        for kind in base_kinds
    ]
    digest = F.sha2(
        spans.format_spans(spans.filter_spans_by_kind(spans_col, *base_kinds)), 256
    )
    return [
        *counts,
        digest.alias("base_sha256"),
        spans.format_spans(spans_col).alias("spans"),
    ]


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate credentials in each document and classify them as live, shared, example or placeholder."""
    findings_df = scan_secrets(read_corpus_table(spark, data_dir))
    return findings_df.select(
        "doc_id",
        *_span_summary("findings", "assign", "access", "hex"),
        F.expr("array_join(findings.verdict, ',') AS verdicts"),
        F.expr(
            "bigint(size(filter(findings, finding -> finding.verdict = 'live'))) AS n_live"
        ),
        F.expr("coalesce(array_max(findings.n_repositories), 0L) AS most_repositories"),
        F.expr("coalesce(array_max(findings.n_owners), 0L) AS most_owners"),
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out a third of the labels from training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _is_held_out(3, 1)
    model = train_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id", held_out, "score", F.expr("int(score >= 0.7) AS predicted")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose ``vec_id`` is a multiple of 50."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings.filter("vec_id % 50 = 0"), embeddings, k=5
    )


EMBEDDING_NEIGHBOURS_SQL = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x != 0)) > 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           list_dot_product(q.v, c.v) / sqrt(list_dot_product(q.v, q.v) * list_dot_product(c.v, c.v)) AS score
    FROM usable q JOIN usable c ON len(q.v) = len(c.v) AND q.vec_id != c.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences of 4,096 word-level BPE token ids, with a checksum for each segment."""
    segments = pack_documents(docs, "word_bpe_49k.json", end_id=2, capacity=4096)
    checksum = F.crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document segment."""
    return pack_for_training(read_corpus_table(spark, data_dir)).drop("ids")


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical after whitespace normalisation and flag the one to keep in each group."""
    groups = find_exact_duplicate_groups(read_corpus_table(spark, data_dir))
    return groups.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


EXACT_DEDUP_SQL = r"""
WITH texts AS (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size, doc_id = keep_id AS kept,
       sha256(text) AS text_sha256
FROM texts WINDOW same AS (PARTITION BY text)
"""


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document with byte-level BPE, returning digests of the token ids and decoded text."""
    vocabulary = bpe.Vocabulary.load("byte_bpe_50k.tiktoken")
    return bpe.encode(read_corpus_table(spark, data_dir), vocabulary).select(
        "doc_id",
        F.expr("bigint(size(ids)) AS n_tokens"),
        F.expr("sha2(array_join(CAST(ids AS array<string>), ' '), 256) AS ids_sha256"),
        F.sha2(bpe.decode("ids", vocabulary), 256).alias("decoded_sha256"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PII spans in each document with their confidence scores."""
    pii_df = detect_pii(read_corpus_table(spark, data_dir)).withColumnRenamed(
        "spans", "found"
    )
    scores = F.expr("array_join(CAST(found.score AS array<string>), ',') AS scores")
    return pii_df.select(
        "doc_id", *_span_summary("found", "email", "ip", "card", "phone"), scores
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on the corpus, holding out a seventh of the documents."""
    held_out = _is_held_out(7, 2)
    scores = score_documents(read_corpus_table(spark, data_dir), ~held_out)
    base_score = F.col("unigram_score").alias("base_score")
    return scores.select(
        "doc_id", held_out, "n_tokens", "n_known", "train_tokens", base_score, "score"
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents and flag the one to keep in each cluster."""
    return find_near_duplicate_clusters(read_corpus_table(spark, data_dir)).drop(
        "digest"
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the labels from training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _is_held_out(4, 2)
    predictions = identify_languages(
        docs, train_language_identifier(docs.filter(~held_out))
    )
    return predictions.select("doc_id", held_out, "lang_pred", "score", "rejected")
