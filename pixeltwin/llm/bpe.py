"""Byte-level BPE encoding and decoding that produces the same token ids as tiktoken for the same ranks.

The distinct pieces in a chunk of text are bucketed by length, and each bucket becomes a padded matrix with one
piece per row. In each step, every row merges its leftmost lowest-ranked pair and shifts the remaining ids left.
"""

import base64
import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixeltwin.llm.arrays import (
    to_list_array,
    flatten_lists,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)
from pixeltwin.llm.texts import (
    Words,
    iter_chunks,
    select_id_and_text,
    resolve_tokenizer_path,
)

# Matches contractions, then words, numbers and other symbols with an optional leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Merging a row is quadratic in its length, so the rare pieces longer than the widest bucket use a heap instead.
BUCKET_WIDTHS = (4, 6, 8, 10, 12, 16, 24, 32, 64, 128, 256, 512)

_NO_MERGE = np.iinfo(np.int32).max


class PairTable(NamedTuple):
    """An open-addressing hash table mapping a pair of token ids to the rank (also the id) of the merged token."""

    keys: np.ndarray
    ranks: np.ndarray

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left.astype(np.uint64) + np.uint64(1)) << np.uint64(32) | right.astype(
            np.uint64
        )

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return mix64(keys).view(np.int64) & (len(self.keys) - 1)

    @classmethod
    def build(cls, ranks: dict[bytes, int]) -> "PairTable":
        splits = (
            (token[:pos], token[pos:], rank)
            for token, rank in ranks.items()
            for pos in range(1, len(token))
        )
        pairs = [
            (ranks[left], ranks[right], rank)
            for left, right, rank in splits
            if left in ranks and right in ranks
        ]
        left, right, merged = np.array(pairs, np.int32).reshape(-1, 3).T
        size = 4 << len(pairs).bit_length()
        table = cls(np.zeros(size, np.uint64), np.full(size, _NO_MERGE, np.int32))
        keys = cls._key(left, right)
        slots = table._home(keys)
        while len(keys):
            is_free = table.keys[slots] == 0
            table.keys[slots[is_free]] = keys[is_free]
            inserted = table.keys[slots] == keys
            table.ranks[slots[inserted]] = merged[inserted]
            keys = keys[~inserted]
            merged = merged[~inserted]
            slots = (slots[~inserted] + 1) % size
        return table

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = self._key(left, right).ravel()
        slots = self._home(keys)
        pending = np.arange(len(keys))
        while len(pending):
            slot_keys = self.keys[slots[pending]]
            pending = pending[(slot_keys != keys[pending]) & (slot_keys != 0)]
            slots[pending] = (slots[pending] + 1) % len(self.keys)
        return self.ranks[slots].reshape(left.shape)

    def as_dict(self) -> dict[tuple[int, int], int]:
        occupied = np.flatnonzero(self.keys)
        left, right = np.divmod(self.keys[occupied], 1 << 32)
        return dict(
            zip(zip((left - 1).tolist(), right.tolist()), self.ranks[occupied].tolist())
        )


def _merge_matrix(
    ids: np.ndarray, lengths: np.ndarray, pairs: PairTable
) -> tuple[np.ndarray, np.ndarray]:
    """Apply BPE merges to each row of a padded matrix. Return the concatenated ids and the new row lengths."""
    columns = np.arange(ids.shape[1])
    ranks = np.full_like(ids, _NO_MERGE)
    ranks[:, :-1] = np.where(
        columns[1:] < lengths[:, None], pairs.rank(ids[:, :-1], ids[:, 1:]), _NO_MERGE
    )
    merged = np.empty_like(ids)
    lengths = lengths.copy()
    active = np.arange(len(ids))
    while True:
        pos = ranks.argmin(axis=1)
        min_rank = ranks[np.arange(len(pos)), pos]
        can_merge = min_rank != _NO_MERGE
        merged[active[~can_merge], : ids.shape[1]] = ids[~can_merge]
        if not can_merge.any():
            return merged[columns < lengths[:, None]], lengths
        active = active[can_merge]
        ids = ids[can_merge]
        ranks = ranks[can_merge]
        pos = pos[can_merge]
        min_rank = min_rank[can_merge]

        is_prefix = columns[: ids.shape[1] - 1] < pos[:, None]
        ids = np.where(is_prefix, ids[:, :-1], ids[:, 1:])
        ranks = np.where(is_prefix, ranks[:, :-1], ranks[:, 1:])
        ids[np.arange(len(pos)), pos] = min_rank
        lengths[active] -= 1
        # Only the two pairs that include the merged token need new ranks.
        rows = np.flatnonzero(pos > 0)
        ranks[rows, pos[rows] - 1] = pairs.rank(
            ids[rows, pos[rows] - 1], min_rank[rows]
        )
        rows = np.flatnonzero(pos + 1 < lengths[active])
        ranks[rows, pos[rows]] = pairs.rank(min_rank[rows], ids[rows, pos[rows] + 1])


def _merge_long_piece(ids: list[int], pairs: dict[tuple[int, int], int]) -> list[int]:
    """Apply BPE merges to one piece using a heap and a linked list, in the same order as ``_merge_matrix``."""
    ids = [None, *ids, None]
    prev_pos = list(range(-1, len(ids) - 1))
    next_pos = list(range(1, len(ids) + 1))
    heap = sorted(
        (pairs[pair], pos)
        for pos, pair in enumerate(zip(ids, ids[1:]))
        if pair in pairs
    )
    while heap:
        rank, pos = heapq.heappop(heap)
        if pairs.get((ids[pos], ids[right := next_pos[pos]])) != rank:
            continue
        ids[pos], ids[right] = rank, None
        next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
        for left in (prev_pos[pos], pos):
            if (pair := (ids[left], ids[next_pos[left]])) in pairs:
                heapq.heappush(heap, (pairs[pair], left))
    return [token for token in ids if token is not None]


class Vocabulary(NamedTuple):
    """A byte-level BPE vocabulary: tokens in rank order, with precomputed lookup tables for fast encoding."""

    tokens: pa.Array
    byte_ids: np.ndarray
    pairs: PairTable
    pattern: str

    @classmethod
    def load(
        cls, name: str, folder: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Load a ``.tiktoken`` file with one base64 token and rank per line. All 256 single bytes must be present."""
        lines = filter(
            None,
            map(
                bytes.split,
                resolve_tokenizer_path(name, folder).read_bytes().splitlines(),
            ),
        )
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pa.binary(),
        )
        byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
        return cls(tokens, byte_ids, PairTable.build(ranks), pattern)

    def _encode_pieces(
        self, pieces: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a buffer of token ids and each piece's start and length in it. Merges shorten pieces in place."""
        byte_lengths = pc.binary_length(pieces).to_numpy()
        starts = lengths_to_offsets(byte_lengths)[:-1]
        lengths = byte_lengths.copy()
        ids = self.byte_ids[
            np.frombuffer(b"".join(pieces.to_numpy(zero_copy_only=False)), np.uint8)
        ]

        exact_match_ids = pc.index_in(pieces, self.tokens).fill_null(-1).to_numpy()
        is_token = exact_match_ids >= 0
        ids[starts[is_token]], lengths[is_token] = exact_match_ids[is_token], 1
        buckets = np.where(is_token, -1, np.searchsorted(BUCKET_WIDTHS, byte_lengths))
        for bucket, width in enumerate(BUCKET_WIDTHS):
            if len(rows := np.flatnonzero(buckets == bucket)):
                matrix = ids.take(starts[rows, None] + np.arange(width), mode="clip")
                merged, lengths[rows] = _merge_matrix(
                    matrix, byte_lengths[rows], self.pairs
                )
                ids[concat_ranges(starts[rows], lengths[rows])] = merged
        if len(rows := np.flatnonzero(buckets == len(BUCKET_WIDTHS))):
            pairs = self.pairs.as_dict()
            for row, start in zip(rows, starts[rows]):
                merged = _merge_long_piece(
                    ids[start : start + byte_lengths[row]].tolist(), pairs
                )
                ids[start : start + len(merged)], lengths[row] = merged, len(merged)
        return ids, starts, lengths

    def encode_batch(self, texts: pa.Array) -> pa.ListArray:
        split = regex.compile(self.pattern).findall
        pieces = Words.of_lists(
            pa.array(
                map(split, texts.to_pylist()), pa.list_(pa.string()), size=len(texts)
            )
        )
        ids, starts, lengths = self._encode_pieces(pieces.vocabulary.cast(pa.binary()))
        lengths = lengths[pieces.ids]
        return to_list_array(
            ids[concat_ranges(starts[pieces.ids], lengths)],
            lengths_to_offsets(lengths)[pieces.offsets],
        )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise every row and return ``(doc_id, ids)``, without a shuffle.

    Special tokens are not recognised and are encoded as ordinary text. Null or empty text produces an empty array.
    """

    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "ids": vocabulary.encode_batch(chunk["text"]),
                }
            )

    return select_id_and_text(docs, id_col, text_col).mapInArrow(
        encode_chunks, "doc_id long, ids array<int>"
    )


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode arrays of token ids to bytes. Return null if the array is null or contains a null or unknown id."""
    tokens = vocabulary.tokens

    def join_tokens(id_lists: pa.Array) -> pa.Array:
        flat_ids, offsets = flatten_lists(id_lists)
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(tokens))
        )
        joined = pc.binary_join(
            to_list_array(tokens.take(pc.if_else(in_range, flat_ids, None)), offsets),
            b"",
        )
        return pc.if_else(id_lists.is_valid(), joined, None)

    return F.arrow_udf(join_tokens, "binary")(ids)
