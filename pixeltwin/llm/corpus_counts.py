"""Compute corpus-wide counts for the n-grams in each block of text.

Each block sends its distinct n-grams, as sorted 64-bit hashes with local counts, to the shards that own those
hashes. Each shard sums the counts and responds with only the totals, in request order. An n-gram contributes one
entry per block regardless of its frequency, so there are no hot keys and every group has a bounded size.

Two totals are computed: one over all training blocks, and one over the ``KEPT`` blocks only. The latter is returned
only to ``DELETED`` (held-out) blocks.
"""

from collections.abc import Callable, Iterator
from math import ceil, isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.pandas.types import from_arrow_schema

from pixeltwin.llm.arrays import iter_rows, compress_ints, decompress_ints
from pixeltwin.runtime import materialize, estimate_task_count

# The data split of a block: counted, counted but held out while fitting weights, or only scored.
KEPT, DELETED, UNSEEN = range(3)

SHARD_KEYS = 1_500_000

# Above this many shards, each request would hold only a few keys, so requests are pre-aggregated at relays.
MAX_FAN_OUT = 8_192

_REQUESTS = pa.schema(
    dict.fromkeys(("shard", "block", "part", "first"), pa.int64())
    | dict.fromkeys(("gaps", "counts", "kept_counts"), pa.binary())
)
_ANSWERS = "shard long, block long, totals binary, kept_totals binary, n_distinct long, n_distinct_kept long"


def _build_shard_requests(
    n_shards: int, block: int, part: int, keys: np.ndarray, **counts: np.ndarray
) -> pa.RecordBatch:
    """Partition sorted keys into one request per shard. Each shard owns an equal range of the hash space."""
    shards = (keys >> np.uint64(32)).astype(np.int64) * n_shards >> 32
    boundaries = np.flatnonzero(np.diff(shards, prepend=-1, append=-1))
    rows = [
        {
            "shard": int(shards[start]),
            "block": block,
            "part": part,
            "first": int(keys[start].view(np.int64)),
            "gaps": compress_ints(np.diff(keys[start:end])),
            **{
                name: compress_ints(values[start:end])
                for name, values in counts.items()
            },
        }
        for start, end in zip(boundaries, boundaries[1:])
    ]
    return pa.RecordBatch.from_pylist(rows, _REQUESTS)


class _Merged(NamedTuple):
    """Counts summed by key across requests. ``places`` holds each request's indices into the distinct ``keys``."""

    requests: pa.Table
    places: list[np.ndarray]
    keys: np.ndarray
    counts: np.ndarray
    kept_counts: np.ndarray

    @classmethod
    def of(cls, requests: pa.Table) -> "_Merged":
        keys, counts, kept_counts = [], [], []
        for row in requests.to_pylist():
            keys.append(
                np.append(row["first"], decompress_ints(row["gaps"]))
                .view(np.uint64)
                .cumsum()
            )
            counts.append(decompress_ints(row["counts"]))
            kept_counts.append(
                decompress_ints(row["kept_counts"])
                if row["kept_counts"]
                else counts[-1] * (row["part"] == KEPT)
            )
        distinct_keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
        sums = [
            np.bincount(inverse, np.concatenate(values))
            for values in (counts, kept_counts)
        ]
        return cls(
            requests,
            np.split(inverse, np.cumsum(list(map(len, keys)))[:-1]),
            distinct_keys,
            *sums,
        )

    def answers(
        self,
        totals: np.ndarray,
        kept_totals: np.ndarray,
        n_distinct: int,
        n_distinct_kept: int,
    ) -> pa.Table:
        """Build one response per request. Only the first carries the distinct key counts, so they sum correctly."""
        parts = self.requests["part"].to_numpy()
        is_first = np.arange(len(self.places)) == 0
        kept_blobs = [
            compress_ints(kept_totals[idx]) if part == DELETED else None
            for idx, part in zip(self.places, parts)
        ]
        return pa.table(
            {
                **{name: self.requests[name] for name in ("shard", "block")},
                "totals": [compress_ints(totals[idx]) for idx in self.places],
                "kept_totals": pa.array(kept_blobs, pa.binary()),
                "n_distinct": is_first * n_distinct,
                "n_distinct_kept": is_first * n_distinct_kept,
            }
        )


def _build_responses(requests: pa.Table) -> pa.Table:
    merged = _Merged.of(requests)
    totals = merged.counts, merged.kept_counts
    return merged.answers(*totals, *map(np.count_nonzero, totals))


def _forward_requests(n_shards: int, requests: pa.Table) -> pa.Table:
    merged = _Merged.of(requests)
    relay_id = requests["relay"][0].as_py()
    forwarded = _build_shard_requests(
        n_shards,
        relay_id,
        DELETED,
        merged.keys,
        counts=merged.counts,
        kept_counts=merged.kept_counts,
    )
    return pa.table(forwarded)


def _relay_responses(requests: pa.Table, answers: pa.Table) -> pa.Table:
    totals = (totals_in_key_order(answers, name) for name in ("totals", "kept_totals"))
    n_distinct = (
        answers[name].to_numpy().sum() for name in ("n_distinct", "n_distinct_kept")
    )
    return _Merged.of(requests).answers(*totals, *n_distinct)


def totals_in_key_order(answers: pa.Table, column: str) -> np.ndarray:
    """Concatenate a block's shard responses into one total per key, in sorted key order."""
    return np.concatenate(
        [decompress_ints(blob) for blob in answers.sort_by("shard")[column].to_pylist()]
    )


def compute_corpus_counts(
    blocks: DataFrame, extract_keys: Callable[[dict], np.ndarray], n_keys: int
) -> DataFrame:
    """Return responses with the corpus-wide counts of each block's keys.

    ``blocks`` must have ``block`` (id) and ``part`` columns. ``n_keys`` is an upper bound on the total number of
    keys that ``extract_keys`` returns for its rows.
    """
    n_shards = max(
        blocks.sparkSession.sparkContext.defaultParallelism, ceil(n_keys / SHARD_KEYS)
    )
    fan_out = n_shards if n_shards <= MAX_FAN_OUT else isqrt(n_shards)
    schema = from_arrow_schema(_REQUESTS)

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_rows(batches):
            keys, counts = np.unique(extract_keys(block), return_counts=True)
            yield _build_shard_requests(
                fan_out,
                block["block"],
                block["part"],
                keys,
                counts=counts * (block["part"] != UNSEEN),
            )

    def forward(relay_requests: pa.Table) -> pa.Table:
        return _forward_requests(n_shards, relay_requests)

    def group_by(column: str, df: DataFrame) -> GroupedData:
        return df.repartition(
            estimate_task_count(df.sparkSession, n_shards, 1), column
        ).groupBy(column)

    requests_df = blocks.mapInArrow(build_requests, schema)
    if fan_out == n_shards:
        return group_by("shard", requests_df).applyInArrow(_build_responses, _ANSWERS)
    relayed = materialize(
        requests_df.selectExpr(
            "*", f"shard * {fan_out} + pmod(xxhash64(block), {fan_out}) AS relay"
        )
    )
    forwarded_df = group_by("relay", relayed.rows).applyInArrow(forward, schema)
    responses_df = materialize(
        group_by("shard", forwarded_df).applyInArrow(_build_responses, _ANSWERS)
    ).rows
    return (
        group_by("relay", relayed.rows)
        .cogroup(group_by("block", responses_df))
        .applyInArrow(_relay_responses, _ANSWERS)
    )
