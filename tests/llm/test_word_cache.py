import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from pixeltwin.llm.arrays import concat_binary_runs
from pixeltwin.llm.word_cache import WordCache

CHUNKS = [[], ["ab", "", "é語"], ["cd", "ab"], [], ["é語", "cd", ""], ["ef"]]


@pytest.mark.parametrize(("max_bytes", "n_computed"), [(1 << 20, 5), (0, 9)])
def test_cache_returns_correct_values_and_recomputes_only_when_full(
    max_bytes, n_computed
):
    cache, computed_words = WordCache(max_bytes), []

    def reverse_words(words: pa.Array) -> pa.Array:
        computed_words.extend(words.to_pylist())
        return pc.utf8_reverse(words)

    for words in CHUNKS:
        assert cache.values_of(
            pa.array(words, pa.string()), reverse_words
        ).to_pylist() == [word[::-1] for word in words]
    assert len(computed_words) == n_computed


def test_concat_binary_runs_handles_sliced_and_empty_arrays():
    blobs = pa.array([b"x", b"a", b"", b"bc", b"d"]).slice(1)
    assert concat_binary_runs(blobs, np.array([0, 0, 3, 4])).to_pylist() == [
        b"",
        b"abc",
        b"d",
    ]
    assert concat_binary_runs(
        pa.array([], pa.binary()), np.array([0, 0])
    ).to_pylist() == [b""]
