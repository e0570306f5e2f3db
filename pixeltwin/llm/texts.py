"""Helpers for processing text in size-bounded Arrow chunks and tokenizing it into words."""

import ctypes
import os
from collections.abc import Iterable, Iterator
from contextlib import suppress
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pixeltwin.llm.arrays import flatten_lists, lengths_to_offsets, owners
from pixeltwin.runtime import repartition_small_input

# Target amount of text a task processes at a time. A chunk can exceed it by at most one document.
CHUNK_BYTES = 2 << 20

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batches(spark: SparkSession, max_bytes: int = 4 * CHUNK_BYTES) -> None:
    """Cap the size of Arrow batches sent to Python workers, unless the session already sets a limit.

    Spark's default batch of 10,000 documents is tens of megabytes, and each task holds several copies off-heap: as
    Arrow vectors, as a serialised message and in the Python worker.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, max_bytes)


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string, and invalid UTF-8 with replacement characters."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def select_id_and_text(
    docs: DataFrame, id_col: str, text_col: str, **extra_cols: Column
) -> DataFrame:
    """Project documents to ``(doc_id, text)`` plus any ``extra_cols``."""
    aliased = [column.alias(name) for name, column in extra_cols.items()]
    return repartition_small_input(
        docs.select(
            F.col(id_col).cast("long").alias("doc_id"),
            sanitize_text(text_col).alias("text"),
            *aliased
        )
    )


def resolve_tokenizer_path(name: str, base_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file. Relative names resolve against ``base_dir`` (default: ``$TOKENIZER_DIR``)."""
    return (
        Path(name)
        if Path(name).is_absolute()
        else Path(base_dir or os.environ["TOKENIZER_DIR"], name)
    )


def _release_freed_memory() -> None:
    """Return freed memory to the OS, as reused workers would otherwise stay at peak usage. Trimming requires glibc."""
    pa.default_memory_pool().release_unused()
    with suppress(OSError):
        ctypes.CDLL("libc.so.6").malloc_trim(0)


def iter_chunk_bounds(
    texts: pa.Array, max_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[int, int]]:
    """Yield ``(offset, length)`` for consecutive slices of ``texts`` of roughly ``max_bytes`` each."""
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    chunk_starts = np.flatnonzero(np.diff(byte_offsets // max_bytes, prepend=-1))
    _release_freed_memory()
    yield from (
        (start, end - start)
        for start, end in pairwise([*chunk_starts.tolist(), len(texts)])
    )
    _release_freed_memory()


def iter_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches with a ``text`` column into non-empty chunks of roughly ``max_bytes`` of text."""
    for batch in batches:
        yield from (
            batch.slice(*bounds)
            for bounds in iter_chunk_bounds(batch["text"], max_bytes)
        )


class Words(NamedTuple):
    """Dictionary-encoded words for a batch of texts: text ``i`` is ``vocabulary[ids[offsets[i]:offsets[i + 1]]]``.

    This lets string operations run once per vocabulary entry instead of once per occurrence.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lists(cls, lists: pa.ListArray) -> "Words":
        """Dictionary-encode lists of strings, dropping empty strings."""
        words, offsets = flatten_lists(lists)
        non_empty = pc.not_equal(words, "")
        encoded = words.filter(non_empty).dictionary_encode()
        offsets = lengths_to_offsets(non_empty.to_numpy(zero_copy_only=False))[offsets]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split texts on runs of ASCII whitespace."""
        return cls.of_lists(pc.ascii_split_whitespace(texts))

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each word occurrence."""
        return owners(self.offsets)
