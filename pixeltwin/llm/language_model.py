"""Score texts with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability interpolates a uniform floor with the maximum-likelihood estimates of each order. The weights
depend on the count of the longest known context. They are learned by expectation-maximisation (EM) on a held-out
(*deleted*) split of the training texts, using counts from the rest; scoring then uses counts from all training texts.

Counts are never pruned or collected to the driver. Texts are tokenised once into blocks, and each block receives
the corpus totals of its own n-grams, which are identified by 64-bit hashes (see ``compute_corpus_counts``).
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixeltwin.llm.arrays import (
    iter_rows,
    hash_strings,
    mix64,
    lengths_to_offsets,
    owners,
    compress_ints,
    decompress_ints,
)
from pixeltwin.llm.corpus_counts import (
    DELETED,
    KEPT,
    UNSEEN,
    compute_corpus_counts,
    totals_in_key_order,
)
from pixeltwin.llm.texts import Words, iter_chunks, select_id_and_text
from pixeltwin.operators.relational import aggregate, union_all
from pixeltwin.runtime import materialize, estimate_task_count

BLOCK_BYTES = 8 << 20
TUNED_TOKENS_PER_TASK = 3_000_000

# Contexts of the same length are bucketed by the bit length of their count.
_COUNT_CLASSES = 48
# Each bucket has a uniform prior with a pseudocount of one token, so that no weight drops to zero.
_PRIOR_TOKENS = 1.0


class _Tokens(NamedTuple):
    """A block's tokens, as indices into ``hashes``. Index 0 is the end-of-text token, also used as start padding."""

    hashes: np.ndarray
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, block: dict) -> "_Tokens":
        return cls(
            np.frombuffer(block["hashes"], "<u8"),
            decompress_ints(block["ids"]),
            lengths_to_offsets(decompress_ints(block["lengths"])),
        )

    def grams(self, order: int) -> np.ndarray:
        """Return the hash of the n-gram that ends at each token."""
        keys = shifted_hashes = self.hashes[self.ids]
        for _ in range(1, order):
            shifted_hashes = np.roll(shifted_hashes, 1)
            shifted_hashes[self.offsets[:-1]] = self.hashes[0]
            keys = mix64(keys) + shifted_hashes
        return keys

    def places(self, order: int) -> np.ndarray:
        """Return the index of each token's n-gram among the block's distinct n-grams, sorted by hash."""
        if order == 1:
            return np.unique(self.hashes, return_inverse=True)[1][self.ids]
        return np.unique(self.grams(order), return_inverse=True)[1]


def _build_token_block(texts: pa.Table, part: int) -> pa.RecordBatch:
    words = Words.split(pc.ascii_lower(texts["text"].combine_chunks()))
    # Frequent words get small ids, which compress well. Words are never empty, so "" can be the end-of-text token.
    by_frequency = np.argsort(-np.bincount(words.ids))
    hashes = hash_strings(
        pa.concat_arrays([pa.array([""]), words.vocabulary.take(by_frequency)])
    )
    ids = np.insert(np.argsort(by_frequency)[words.ids] + 1, words.offsets[1:], 0)
    metadata = {
        "part": part,
        "n_texts": len(texts),
        "n_tokens": len(ids),
        "n_words": len(hashes),
    }
    blobs = {
        "hashes": hashes.tobytes(),
        "ids": compress_ints(ids),
        "lengths": compress_ints(words.lengths + 1),
    }
    doc_ids = pa.ListArray.from_arrays(
        [0, len(texts)], texts["doc_id"].combine_chunks()
    )
    return pa.RecordBatch.from_pylist([metadata | blobs]).append_column(
        "doc_ids", doc_ids
    )


def _tokenise(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffers = {part: [] for part in (KEPT, DELETED, UNSEEN)}
    for chunk in iter_chunks(batches, max(1, block_bytes // 8)):
        for part, texts in buffers.items():
            if len(part_rows := chunk.filter(pc.equal(chunk["part"], part))):
                texts.append(part_rows)
            if sum(batch.nbytes for batch in texts) >= block_bytes:
                yield _build_token_block(pa.Table.from_batches(texts), part)
                texts.clear()
    yield from (
        _build_token_block(pa.Table.from_batches(texts), part)
        for part, texts in buffers.items()
        if texts
    )


def _count_ngrams(blocks: DataFrame, order: int, n_keys: int) -> DataFrame:
    ngram_counts = compute_corpus_counts(
        blocks.drop("doc_ids"), lambda block: _Tokens.of(block).grams(order), n_keys
    )
    return materialize(ngram_counts.withColumn("order", F.lit(order))).rows


class _CorpusStats(NamedTuple):
    """Size statistics of the counted corpus, and the maximum n-gram order."""

    n_texts: int
    n_tokens: int
    n_distinct: int
    order: int

    def estimates(
        self, tokens: _Tokens, answers: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's unigram count, context bucket, and probability under each order (row 0 is uniform)."""
        estimates = np.full(
            (self.order + 1, len(tokens.ids)), 1 / (self.n_distinct + 1), np.float32
        )
        buckets = np.zeros(len(tokens.ids), np.int16)
        context_counts = np.full(len(tokens.ids), self.n_tokens)
        for order in range(1, self.order + 1):
            counts = totals_in_key_order(
                answers.filter(pc.equal(answers["order"], order)), "totals"
            )[tokens.places(order)]
            estimates[order] = counts / np.maximum(context_counts, 1)
            if order == 1:
                word_counts = counts
            count_class = np.minimum(np.frexp(context_counts)[1], _COUNT_CLASSES - 1)
            np.copyto(
                buckets, order * _COUNT_CLASSES + count_class, where=context_counts > 0
            )
            # Every word has a successor, so a context's count equals that of the n-gram ending one token earlier.
            context_counts = np.roll(counts, 1)
            context_counts[tokens.offsets[:-1]] = self.n_texts
        return word_counts, buckets, estimates


def _held_out_estimates(
    kept: _CorpusStats, block: pa.Table, answers: pa.Table
) -> pa.Table:
    _, buckets, estimates = kept.estimates(_Tokens.of(block.to_pylist()[0]), answers)
    bucket_ids = np.unique(buckets).astype(np.int32)
    return pa.table(
        {
            "bucket": bucket_ids,
            "estimates": [
                estimates[:, buckets == bucket].tobytes() for bucket in bucket_ids
            ],
        }
    )


def _expected_counts(
    weights: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run the E-step: split each held-out token across orders in proportion to their share of its probability."""
    expected_counts = np.zeros_like(weights)
    for row in iter_rows(batches):
        mixture = weights[row["bucket"]]
        estimates = (
            np.frombuffer(row["estimates"], np.float32)
            .reshape(len(mixture), -1)
            .astype(np.float64)
        )
        expected_counts[row["bucket"]] += mixture * (
            estimates @ (1 / (mixture @ estimates))
        )
    flat_indices = np.flatnonzero(expected_counts)
    yield pa.record_batch(
        {"cell": flat_indices, "share": expected_counts.flat[flat_indices]}
    )


def _learn_weights(
    events: DataFrame, order: int, max_iterations: int, tolerance: float
) -> np.ndarray:
    """Fit each bucket's mixture weights with EM. Orders whose context is unseen in a bucket get zero weight."""
    prior = np.repeat(
        np.tri(order + 1) / np.arange(1, order + 2)[:, None], _COUNT_CLASSES, axis=0
    )
    weights = prior
    for _ in range(max_iterations):
        e_step = events.mapInArrow(
            partial(_expected_counts, weights), "cell long, share double"
        )
        e_step = aggregate(e_step, ["cell"], "sum(share) AS share").toArrow()
        expected_counts = _PRIOR_TOKENS * prior
        expected_counts.flat[e_step["cell"].to_numpy()] += e_step["share"].to_numpy()
        bucket_totals = expected_counts.sum(axis=1, keepdims=True)
        delta = np.abs(expected_counts - weights * bucket_totals).sum() / 2
        weights = expected_counts / bucket_totals
        if delta <= tolerance * bucket_totals.sum():
            break
    return weights


def _score_block(
    corpus: _CorpusStats, weights: np.ndarray, block: pa.Table, answers: pa.Table
) -> pa.Table:
    tokens = _Tokens.of(block.drop_columns("doc_ids").to_pylist()[0])
    counts, buckets, estimates = corpus.estimates(tokens, answers)
    interpolated = sum(
        weights[:, order][buckets] * estimate
        for order, estimate in enumerate(estimates)
    )
    rows = owners(tokens.offsets)
    return pa.table(
        {
            "doc_id": pc.list_flatten(block["doc_ids"]),
            "n_tokens": np.diff(tokens.offsets),
            "n_known": np.bincount(rows, counts > 0).astype(np.int64),
            "unigram_score": np.bincount(
                rows, np.log10((counts + 1) / (corpus.n_tokens + corpus.n_distinct + 1))
            ),
            "score": np.bincount(rows, np.log10(interpolated)),
        }
    )


def _cogroup_with_responses(blocks: DataFrame, answers: DataFrame, n_blocks: int):
    n_tasks = estimate_task_count(blocks.sparkSession, n_blocks, 2)
    blocks, answers = (
        side.repartition(n_tasks, "block").groupBy("block")
        for side in (blocks, answers)
    )
    return blocks.cogroup(answers)


def score_documents(
    docs: DataFrame,
    is_training: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    order: int = 3,
    deleted_share: float = 0.1,
    max_iterations: int = 25,
    tolerance: float = 0.005,
) -> DataFrame:
    """Train on the rows where ``is_training`` is true, and score every row.

    Returns ``(doc_id, n_tokens, n_known, unigram_score, score, train_tokens)``. Texts are split on ASCII whitespace,
    with A-Z lowercased and an end-of-text token appended; a null or empty text has only that token. ``score`` is the
    log10 probability of the text, and ``unigram_score`` is an add-one unigram baseline. All out-of-vocabulary words
    share one uniform slot, so both are finite; with no training text they are 0. Duplicate rows are each counted.

    ``deleted_share`` of the training texts are held out to tune the weights. The split is by content hash, so
    duplicates cannot leak across it. EM stops once an iteration reassigns at most ``tolerance`` of the held-out
    tokens to a different n-gram order.
    """
    if order < 1:
        raise ValueError("order must be positive")
    is_held_out = f"pmod(xxhash64(text), 10000) < {round(deleted_share * 10000)}"
    part_expr = f"CASE WHEN training IS NOT TRUE THEN {UNSEEN} WHEN {is_held_out} THEN {DELETED} ELSE {KEPT} END AS part"
    texts = select_id_and_text(docs, id_col, text_col, training=is_training).selectExpr(
        "doc_id", "text", part_expr
    )
    blocks = texts.mapInArrow(
        partial(_tokenise, BLOCK_BYTES),
        "part long, n_texts long, n_tokens long, n_words long, hashes binary, ids binary, lengths binary, "
        "doc_ids array<long>",
    )
    blocks, n_blocks = materialize(
        blocks.withColumn("block", F.monotonically_increasing_id())
    )
    part_sizes = np.zeros((3, 4), np.int64)
    for row in aggregate(
        blocks, ["part"], "sum(n_texts)", "sum(n_tokens)", "sum(n_words)", "count(*)"
    ).collect():
        part_sizes[row.part] = row[1:]
    n_texts, n_tokens, n_words, blocks_per_part = part_sizes.T.tolist()

    ngram_counts = {
        n: _count_ngrams(blocks, n, sum(n_tokens if n > 1 else n_words))
        for n in range(order, 0, -1)
    }
    n_distinct, n_distinct_kept = (
        ngram_counts[1].selectExpr("sum(n_distinct)", "sum(n_distinct_kept)").first()
    )
    ngram_counts = union_all(ngram_counts.values())

    kept_stats = _CorpusStats(
        n_texts[KEPT], n_tokens[KEPT], n_distinct_kept or 0, order
    )
    kept_counts = ngram_counts.selectExpr(
        "block", "order", "shard", "kept_totals AS totals"
    ).filter("totals IS NOT NULL")
    held_out = _cogroup_with_responses(
        blocks.filter(f"part = {DELETED}").drop("doc_ids"),
        kept_counts,
        blocks_per_part[DELETED],
    )
    estimates = materialize(
        held_out.applyInArrow(
            partial(_held_out_estimates, kept_stats), "bucket int, estimates binary"
        )
    ).rows
    estimates = estimates.coalesce(
        estimate_task_count(docs.sparkSession, n_tokens[DELETED], TUNED_TOKENS_PER_TASK)
    )
    weights = _learn_weights(estimates, order, max_iterations, tolerance)

    corpus_stats = _CorpusStats(
        sum(n_texts[:UNSEEN]), sum(n_tokens[:UNSEEN]), n_distinct or 0, order
    )
    scores = _cogroup_with_responses(
        blocks, ngram_counts.select("block", "order", "shard", "totals"), n_blocks
    ).applyInArrow(
        partial(_score_block, corpus_stats, weights),
        "doc_id long, n_tokens long, n_known long, unigram_score double, score double",
    )
    return scores.withColumn("train_tokens", F.lit(corpus_stats.n_tokens).cast("long"))
