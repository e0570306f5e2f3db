"""Find documents with equal texts, using built-in functions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixeltwin.llm.sieve import BloomFilter, apply_dedup_decisions
from pixeltwin.llm.texts import select_id_and_text, sanitize_text
from pixeltwin.operators.relational import aggregate
from pixeltwin.operators.skew import lookup
from pixeltwin.runtime import materialize


def normalise_whitespace(text: Column | str) -> Column:
    """Replace each run of ASCII white space by one space. Lone spaces, which are most runs, need no replacing."""
    return F.regexp_replace(
        text, r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]++|(?<!\x20))", " "
    )


def _sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _group_by_exact_text(texts: DataFrame) -> DataFrame:
    """Split hash groups by the texts themselves. A task sends one copy of a text, however many it holds."""
    return aggregate(
        texts, ["hash", "text"], "min(doc_id) AS keep_id", "count(*) AS group_size"
    )


def find_exact_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    hash_bytes: int = 16,
) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept, digest)`` for every document, dropped ones too.

    Texts are equal if they are identical once ``normalised``; null counts as empty. Rows are grouped by the first
    ``hash_bytes`` bytes of ``digest``, the text's SHA-256. The texts of groups with several rows are then read again
    and compared byte by byte, so a collision never merges different texts. The smallest id of a group stays; a null
    id stays only if there is no other. Rows that repeat both id and text are one document: they all count towards
    ``group_size`` and give one row.
    """
    texts = select_id_and_text(docs, id_col, text_col)
    short_hash = F.substring("digest", 1, hash_bytes).alias("hash")
    digests, n_rows = materialize(
        texts.select("doc_id", _sha256(normalise_whitespace("text")).alias("digest"))
    )
    hashed = digests.select("*", short_hash)

    repeated = aggregate(hashed, ["hash"], "count(*) AS n").filter("n > 1")
    suspects = BloomFilter(
        BloomFilter(repeated, "hash").possible(hashed), "doc_id"
    ).possible(texts)
    suspects = suspects.select("doc_id", normalise_whitespace("text").alias("text"))
    suspects = suspects.withColumn("digest", _sha256(F.col("text"))).select(
        "*", short_hash
    )
    measures = (
        "min(keep_id) AS keep_id",
        "sum(group_size) AS group_size",
        "count(*) > 1 AS collided",
    )
    groups = materialize(
        aggregate(_group_by_exact_text(suspects), ["hash"], *measures)
    ).rows

    columns = (
        "doc_id",
        "coalesce(keep_id, doc_id) AS keep_id",
        "coalesce(group_size, 1L) AS group_size",
        "digest",
    )
    placed = lookup(hashed.distinct(), groups, ["hash"], "left", n_rows)
    placed = placed.filter("collided IS NOT TRUE").selectExpr(*columns)
    if not (collided := groups.filter("collided").select("hash")).isEmpty():
        mixed, n_mixed = materialize(
            lookup(suspects, collided, ["hash"], largest=n_rows)
        )
        by_text = lookup(
            mixed, _group_by_exact_text(mixed), ["hash", "text"], largest=n_mixed
        )
        placed = placed.union(by_text.selectExpr(*columns).distinct())
    return placed.selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "digest"
    )


def drop_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Keep one row of each group of ``exact_duplicate_groups``, with all its columns."""
    verdicts = materialize(
        find_exact_duplicate_groups(docs, id_col, text_col).filter("group_size > 1")
    ).rows
    return apply_dedup_decisions(
        docs,
        id_col,
        _sha256(normalise_whitespace(sanitize_text(F.col("doc")[text_col]))),
        verdicts,
    )
