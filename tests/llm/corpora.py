"""Small corpora for the tests."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = "doc row hash digest kept score part block node weight label findings identity sieve_word a.b".split()

# The credentials and personal data below are synthetic test data.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "two  words\n",
    "two words ",
    "Two words ",
    "12345 !!! ???",
    "a\x00b \x1c c\x85d\xa0e f",
    "😀 token='😀' Token : \"abc123xyz\" 😀 bob@mail.test",
    "naïve é ́x İstanbul ΟΔΟΣ ǅ ß 日本語のテキスト ١٢٣",
    "it's we'll I'D <|endoftext|> x<|startoftext|>y",
    "toKen=abc token=password=hunter22 apikey:'k/+=.-_9' toKen=abcdefgh ſecret=abcdefgh",
    "AKIA" + "Q7" * 7 + " AKIA" + "Q7" * 8 + " " + "0f" * 11 + "a " + "0f" * 12,
    "a@b.c_d@e.f x@y @z.com a@@b.cc q@r.s.",
    "1.2.3.4.5.6.7.8 256.1.1.1 0001.02.3.255 1.2.3 " + "0" * 5000 + "1.1.1.1",
    "4111 1111 1111 1111 4111-1111-1111-1111, 4111111111111111 4111111111111112",
    "+1 (202) 555-0143. +1234567 +12345678 ++44.20.7946.0958) +1234567890123456",
    "a" * 60_000 + " x@y.zz",
    "ab" * 700 + " " * 900 + "!" * 600 + "é" * 400,
    " ".join(f"w{n % 7919}" for n in range(150_000)),
]


def make_edge_case_rows() -> list[tuple]:
    return [(10**12 + i, text, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)]


def make_documents_table(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from rows that start with ``(doc_id, text)``, filling in the missing columns."""
    rows = [(*row, *("en", "acme/site")[len(row) - 2 :]) for row in rows]
    return pa.Table.from_struct_array(
        pa.array(
            [(*row, len(row[1] or "")) for row in rows], pa.struct(DOCUMENTS_SCHEMA)
        )
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], n_partitions: int = 3
) -> DataFrame:
    """Return a documents DataFrame with extra columns whose names collide with the operators' internal ones."""
    docs_df = spark.createDataFrame(make_documents_table(rows)).repartition(
        n_partitions
    )
    return docs_df.withColumns(dict.fromkeys(COLLIDING_COLUMN_NAMES, F.lit("extra")))


def write_dataset(output_dir: Path, rows: Iterable[tuple]) -> str:
    pq.write_table(make_documents_table(rows), output_dir / "documents.parquet")
    return str(output_dir)


def make_random_words(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(n_words)]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    words = list(words)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = make_random_words(rng, 1)[0]
    return words
