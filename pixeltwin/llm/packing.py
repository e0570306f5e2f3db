"""Pack tokenised documents into training sequences with online, bounded-space best-fit bin packing.

Each task keeps a fixed number of open windows (bins). A document goes into the window with the tightest fit; if it
fits in none, the fullest is emitted to make room. Windows still open at the end are merged across tasks.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import count
from math import ceil
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pixeltwin.llm.texts import iter_chunks, select_id_and_text, resolve_tokenizer_path
from pixeltwin.llm.word_encoder import ID_BYTES, worker_encoder
from pixeltwin.operators.relational import union_all
from pixeltwin.runtime import materialize

# Maximum number of open windows per merge task, except that the fan-in is always at least two upstream tasks.
MERGED_WINDOWS = 512

_PIECES = pa.schema(
    dict.fromkeys(("doc_id", "start", "length", "doc_tokens"), pa.int64())
    | {
        "ids": pa.binary(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "leftover_of": pa.int64(),
    }
)


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids, as little-endian unsigned 32-bit integers."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes

    def part(self, offset: int, length: int) -> "Piece":
        ids = self.ids[offset * ID_BYTES : (offset + length) * ID_BYTES]
        return Piece(self.doc_id, self.start + offset, length, self.doc_tokens, ids)


class PackingLimits(NamedTuple):
    capacity: int
    open_windows: int
    max_padding: int


class BestFitPacker:
    """Best-fit packer with a bounded number of open windows, for one task at one merge level."""

    def __init__(self, limits: PackingLimits, level: int, task: int):
        self._limits, self._task = limits, task
        self._sequence_ids = count(level << 58 | task << 32)
        # (free space, sequence id, pieces), sorted fullest first.
        self._windows: list[tuple[int, int, list[Piece]]] = []
        self._rows: list[tuple] = []

    def _emit(
        self, sequence_id: int, pieces: list[Piece], leftover_of: int | None = None
    ) -> None:
        offset = 0
        for piece in pieces:
            self._rows.append((*piece, sequence_id, offset, leftover_of))
            offset += piece.length

    def add(self, piece: Piece) -> None:
        capacity = self._limits.capacity
        remainder = piece.length % capacity
        for offset in range(0, piece.length - remainder, capacity):
            self._emit(next(self._sequence_ids), [piece.part(offset, capacity)])
        if remainder:
            self._place(
                piece
                if remainder == piece.length
                else piece.part(piece.length - remainder, remainder)
            )

    def _place(self, piece: Piece) -> None:
        best_index = bisect_left(self._windows, (piece.length,))
        if best_index < len(self._windows):
            free_space, sequence_id, pieces = self._windows.pop(best_index)
        elif len(self._windows) < self._limits.open_windows:
            free_space = self._limits.capacity
            sequence_id = next(self._sequence_ids)
            pieces = []
        else:
            free_space, sequence_id, pieces = self._windows.pop(0)
            if free_space > self._limits.max_padding:
                pieces.append(piece.part(0, free_space))
                piece = piece.part(free_space, piece.length - free_space)
            self._emit(sequence_id, pieces)
            return self._place(piece)
        pieces.append(piece)
        if free_space == piece.length:
            self._emit(sequence_id, pieces)
        else:
            insort(self._windows, (free_space - piece.length, sequence_id, pieces))

    def close(self, as_leftovers: bool) -> None:
        """Flush the open windows, either as leftovers for the next merge level or as final sequences."""
        for _, sequence_id, pieces in self._windows:
            self._emit(sequence_id, pieces, self._task if as_leftovers else None)

    def consolidate(self) -> None:
        """Emit the windows within ``max_padding`` and repack the rest sequentially, leaving at most one open."""
        windows, self._windows, self._limits = (
            self._windows,
            [],
            self._limits._replace(open_windows=1),
        )
        for free_space, sequence_id, pieces in windows:
            if free_space <= self._limits.max_padding:
                self._emit(sequence_id, pieces)
                continue
            for piece in pieces:
                self._place(piece)

    def take_rows(self) -> pa.RecordBatch:
        rows, self._rows = self._rows, []
        return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_PIECES)))


def _merge_leftovers(
    pieces: DataFrame,
    limits: PackingLimits,
    level: int,
    fan_in: int,
    n_merge_tasks: int,
) -> DataFrame:
    """Repack the leftovers of each group of ``fan_in`` tasks.

    Each merge task passes at most one window to the next level, or none if it is the only merge task.
    """

    def merge_group(key: tuple[pa.Scalar, ...], leftovers: pa.Table) -> pa.Table:
        packer = BestFitPacker(limits, level, key[0].as_py())
        longest_first = leftovers.sort_by(
            [(name, "descending") for name in ("length", "doc_id", "start")]
        )
        for fields in zip(*(longest_first[name].to_pylist() for name in Piece._fields)):
            packer.add(Piece(*fields))
        packer.consolidate()
        packer.close(as_leftovers=n_merge_tasks > 1)
        return pa.Table.from_batches([packer.take_rows()])

    leftovers = pieces.where("leftover_of IS NOT NULL").selectExpr(
        "*", f"leftover_of div {fan_in} AS merger"
    )
    return (
        leftovers.repartition(n_merge_tasks, "merger")
        .groupBy("merger")
        .applyInArrow(merge_group, pieces.schema)
    )


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 4096,
    open_windows: int = 64,
    max_padding: int = 32,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return a row ``(doc_id, start, length, doc_tokens, ids, sequence_id, offset)`` for each piece of a document.

    Every row of ``docs`` is tokenised with the given ``tokenizers`` file and terminated with ``end_id``; a null or
    empty text yields only that id. ``ids`` holds little-endian unsigned 32-bit integers. The pieces of a sequence are
    contiguous from offset 0 and total at most ``capacity`` tokens. A document is split only if it exceeds that, or to
    fill a window that would otherwise need more than ``max_padding`` padding tokens, so at most one sequence needs more.
    Sequence ids are unique but not consecutive, and depend on how ``docs`` is partitioned. Only leftovers are shuffled.
    """
    if capacity < 1 or open_windows < 1 or max_padding < 0:
        raise ValueError(
            "capacity and open_windows must be positive, and max_padding must not be negative"
        )
    limits = PackingLimits(capacity, open_windows, max_padding)
    tokenizer_json = resolve_tokenizer_path(tokenizer, tokenizer_dir).read_text("utf-8")
    end_id_bytes = end_id.to_bytes(ID_BYTES, "little")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = BestFitPacker(limits, 0, TaskContext.get().partitionId())
        for chunk in iter_chunks(batches):
            for doc_id, ids in zip(
                chunk["doc_id"].to_pylist(),
                worker_encoder(tokenizer_json).encode(chunk["text"]),
            ):
                length = len(ids) // ID_BYTES + 1
                packer.add(Piece(doc_id, 0, length, length, ids + end_id_bytes))
            yield packer.take_rows()
        packer.close(as_leftovers=True)
        yield packer.take_rows()

    # Checkpoint each level so that a task retry cannot change which pieces are leftovers.
    levels = [
        materialize(
            select_id_and_text(docs, id_col, text_col).mapInArrow(
                pack_partition, from_arrow_schema(_PIECES)
            )
        ).rows
    ]
    n_tasks = levels[0].rdd.getNumPartitions()
    windows_per_task = open_windows
    while len(levels) == 1 or n_tasks > 1:
        fan_in = max(2, MERGED_WINDOWS // windows_per_task)
        n_tasks = max(1, ceil(n_tasks / fan_in))
        windows_per_task = 1
        levels.append(
            materialize(
                _merge_leftovers(levels[-1], limits, len(levels), fan_in, n_tasks)
            ).rows
        )
    return union_all(levels).where("leftover_of IS NULL").drop("leftover_of")


def build_padded_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 4096
) -> DataFrame:
    """Assemble pieces into ``(sequence_id, n_tokens, ids)``, padded to ``capacity`` unless the length is a power of two."""
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset) AS ids"),
    )
    padded = F.rpad(
        "ids", F.lit(capacity * ID_BYTES), F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    return sequences.withColumn(
        "ids", F.when(F.bit_count("n_tokens") == 1, F.col("ids")).otherwise(padded)
    )
