"""Cache the results of an expensive per-word function across chunks."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The cache is reset once its words and values exceed this size.
MAX_CACHE_BYTES = 24 << 20


class WordCache:
    """A word-to-value cache backed by two Arrow arrays, which are smaller than a dict and faster for bulk lookups."""

    def __init__(self, max_bytes: int = MAX_CACHE_BYTES):
        self._max_bytes = max_bytes
        self._words: pa.Array | None = None
        self._values: pa.Array | None = None

    def values_of(
        self, words: pa.Array, compute: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return ``compute(words)``, computing only the cache misses. The words must be distinct and non-null."""
        if (
            self._words is None
            or self._words.nbytes + self._values.nbytes > self._max_bytes
        ):
            self._words, self._values = words, compute(words)
            return self._values

        # Build the hash table from the requested words, since there are far fewer of them than cached words.
        request_indices = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[request_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            request_indices.is_valid()
        ).to_numpy()
        if len(miss_indices := np.flatnonzero(cache_indices < 0)):
            new_words = words.take(miss_indices)
            cache_indices[miss_indices] = len(self._words) + np.arange(len(new_words))
            values = pa.concat_arrays([self._values, compute(new_words)])
            self._words, self._values = (
                pa.concat_arrays([self._words, new_words]),
                values,
            )
        return self._values.take(cache_indices)
