"""TF-IDF vectors over word shingles, weighted Jaccard similarity, and weighted MinHash signatures for LSH."""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pixeltwin.llm.arrays import (
    hash_strings,
    mix64,
    compress_ints,
    concat_ranges,
    decompress_ints,
)
from pixeltwin.llm.texts import Words, iter_chunks

# Number of hash buckets for document frequencies, which keeps the table size independent of the corpus size.
IDF_SLOTS = 1 << 22

# Additive smoothing for document frequencies: a fixed pseudo-count plus a fraction of the corpus size. Without it, a
# text's weight would shrink as its near-duplicate count grows, until the few differing shingles dominated.
PRIOR_DOCUMENTS, PRIOR_SHARE = 100, 0.01

# Weights are fixed-point integers in units of 1/16, so sums and comparisons are exact.
_IDF_SCALE = 16
_NUM_SLICES = 64


def shingle_counts(
    texts: pa.Array, shingle_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the sorted 64-bit hashes of each text's distinct shingles, along with their counts.

    Texts are lowercased and split on whitespace. A text with fewer than ``shingle_size`` words, including an empty
    text, produces a single shingle.
    """
    words = Words.split(pc.utf8_lower(texts))
    starts = words.offsets[:-1] + np.arange(len(texts)) * shingle_size
    padded = np.zeros(len(words.ids) + len(texts) * shingle_size, np.uint64)
    padded[concat_ranges(starts, words.lengths)] = hash_strings(words.vocabulary)[
        words.ids
    ]
    hashes = mix64(padded)
    for shift in range(1, shingle_size):
        hashes = mix64(hashes[:-1] + padded[shift:])
    hashes, ends = hashes.view(np.int64), starts + np.maximum(
        1, words.lengths - shingle_size + 1
    )
    return (
        np.unique(hashes[start:end], return_counts=True)
        for start, end in zip(starts.tolist(), ends.tolist())
    )


def _idf_weights(frequencies: np.ndarray, n_texts: int) -> np.ndarray:
    prior = PRIOR_DOCUMENTS + PRIOR_SHARE * n_texts
    idf = 1 + np.log((n_texts + prior) / (np.minimum(frequencies, n_texts) + prior))
    return np.rint(idf * _IDF_SCALE).astype(np.uint8)


def inverse_document_frequencies(texts: DataFrame, shingle_size: int) -> np.ndarray:
    """Return the fixed-point IDF, ``1 + ln((N + prior) / (df + prior))``, of each hash bucket over all of ``texts``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(IDF_SLOTS, np.int64)
        n_texts = 0
        for chunk in iter_chunks(batches):
            hashes = np.concatenate(
                [
                    shingles
                    for shingles, _ in shingle_counts(chunk["text"], shingle_size)
                ]
            )
            np.add.at(counters, hashes & (IDF_SLOTS - 1), 1)
            n_texts += len(chunk)
        if n_texts:
            slices = [compress_ints(part) for part in np.split(counters, _NUM_SLICES)]
            yield pa.record_batch(
                {
                    "slice": range(_NUM_SLICES),
                    "n_texts": [n_texts] * _NUM_SLICES,
                    "counters": slices,
                }
            )

    def reduce_to_idf(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = defaultdict(int)
        n_texts = defaultdict(int)
        for row in (row for batch in batches for row in batch.to_pylist()):
            counters[row["slice"]] += decompress_ints(row["counters"])
            n_texts[row["slice"]] += row["n_texts"]
        for slice_id, total in counters.items():
            yield pa.record_batch(
                {
                    "slice": [slice_id],
                    "weights": [_idf_weights(total, n_texts[slice_id]).tobytes()],
                }
            )

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "slice long, n_texts long, counters binary"
    )
    slices = sorted(
        partial_counts.repartition("slice")
        .mapInArrow(reduce_to_idf, "slice long, weights binary")
        .collect()
    )
    if not slices:
        return np.full(IDF_SLOTS, _IDF_SCALE, np.uint8)
    return np.concatenate([np.frombuffer(row.weights, np.uint8) for row in slices])


def tf_idf(
    texts: pa.Array, shingle_size: int, idf: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's sorted shingle hashes and their integer TF-IDF weights."""
    for shingles, counts in shingle_counts(texts, shingle_size):
        yield shingles, counts * idf[shingles & (IDF_SLOTS - 1)]


def weighted_jaccard(
    a: np.ndarray, a_weights: np.ndarray, b: np.ndarray, b_weights: np.ndarray
) -> float:
    """Return the weighted Jaccard similarity, ``sum(min) / sum(max)``, of two vectors. Shingles must be sorted."""
    indices = np.minimum(np.searchsorted(b, a), len(b) - 1)
    intersection = np.minimum(a_weights, b_weights[indices])[b[indices] == a].sum()
    return intersection / (a_weights.sum() + b_weights.sum() - intersection)


class WeightedMinHashSampler:
    """Improved consistent weighted sampling (Ioffe, ICDM 2010).

    Two vectors produce the same sample with probability equal to their weighted Jaccard similarity. Each shingle
    needs three random values per sample, read from seeded lookup tables indexed by disjoint bit ranges of its hash.
    """

    _TABLE_BITS = 12
    _SHINGLES_AT_ONCE = 512

    def __init__(self, n_samples: int, seed: int):
        rng = np.random.default_rng(seed)
        shape = (1 << self._TABLE_BITS, n_samples)
        self._r = rng.gamma(2, size=shape).astype(np.float32)
        self._log_c = np.log(rng.gamma(2, size=shape)).astype(np.float32)
        self._beta = rng.random(shape, np.float32)
        self._samples = np.arange(n_samples)

    def _rows(self, shingles: np.ndarray, table_number: int) -> np.ndarray:
        return (shingles >> (64 - table_number * self._TABLE_BITS)) & (len(self._r) - 1)

    def sample(self, shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the MinHash signature: for each sample, a hash of the selected shingle and its quantised log weight."""
        min_log_a = np.full(len(self._samples), np.inf, np.float32)
        signature = np.zeros(len(self._samples), np.int64)
        log_weights = np.log(weights).astype(np.float32)[:, None]
        for start in range(0, len(shingles), self._SHINGLES_AT_ONCE):
            batch = shingles[start : start + self._SHINGLES_AT_ONCE]
            r = self._r.take(self._rows(batch, 1), axis=0)
            beta = self._beta.take(self._rows(batch, 2), axis=0)
            quantised = np.floor(log_weights[start : start + len(batch)] / r + beta)
            log_a = self._log_c.take(self._rows(batch, 3), axis=0) - r * (
                quantised - beta + 1
            )
            min_idx = log_a.argmin(axis=0)
            is_new_min = log_a[min_idx, self._samples] < min_log_a
            np.copyto(min_log_a, log_a[min_idx, self._samples], where=is_new_min)
            np.copyto(
                signature,
                batch[min_idx] + quantised[min_idx, self._samples].astype(np.int64),
                where=is_new_min,
            )
        return signature.view(np.uint64)


def lsh_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each row of ``signatures`` into one key per LSH band."""
    keys = np.arange(n_bands, dtype=np.uint64)
    for block in np.split(signatures, signatures.shape[1] // n_bands, axis=1):
        keys = mix64(mix64(keys) + block)
    return keys.view(np.int64)
