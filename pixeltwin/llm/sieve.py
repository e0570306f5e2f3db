"""Keep texts out of shuffles when a join concerns only some of the documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixeltwin.runtime import materialize

# The filter has at most this many rows of two longs, however many keys there are, so it is safe to broadcast.
SIEVE_WORDS = 1 << 19


class BloomFilter:
    """A blocked Bloom filter over the values of one column, null included, made of built-in functions only.

    It never misses a key. As it fills up, it lets more other rows through to the exact join that follows it.
    """

    def __init__(self, keys: DataFrame, column: str):
        self._slot = F.expr(f"pmod(xxhash64({column}), {SIEVE_WORDS})")
        self._mask = F.expr(
            " | ".join(
                f"shiftleft(1L, int(pmod(xxhash64({column}, {n}), 64)))" for n in (1, 2)
            )
        )
        words = keys.groupBy(self._slot.alias("sieve_slot")).agg(
            F.bit_or(self._mask).alias("sieve_word")
        )
        self._words = materialize(words).rows

    def _where(self, rows: DataFrame, passing: bool) -> DataFrame:
        passes = F.col("sieve_word").bitwiseAND(self._mask).eqNullSafe(self._mask)
        probed = rows.join(
            F.broadcast(self._words), self._slot == F.col("sieve_slot"), "left"
        )
        return probed.filter(passes == passing).select(*rows.columns)

    def possible(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose value may be among the keys."""
        return self._where(rows, True)

    def impossible(self, rows: DataFrame) -> DataFrame:
        """Return all the other rows."""
        return self._where(rows, False)


def apply_dedup_decisions(
    docs: DataFrame, id_col: str, digest: Column, verdicts: DataFrame
) -> DataFrame:
    """Apply ``verdicts(doc_id, digest, kept)`` to documents, keeping their columns and those without a verdict.

    ``digest`` tells rows with one id apart; it reads the document from the struct column ``doc``. Of rows that
    share a winning verdict, one stays.
    """
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.struct("*").alias("doc")
    )
    sieve = BloomFilter(verdicts, "doc_id")
    contested = sieve.possible(rows).select(
        F.struct("doc_id", digest.alias("digest")).alias("identity"), "doc"
    )
    judged = contested.join(
        verdicts.select(F.struct("doc_id", "digest").alias("identity"), "kept"),
        "identity",
        "left",
    )
    winners = judged.filter("kept IS NOT FALSE").dropDuplicates(["identity"])
    return (
        sieve.impossible(rows)
        .select("doc")
        .union(winners.select("doc"))
        .select("doc.*")
    )
