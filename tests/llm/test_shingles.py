import tracemalloc

import numpy as np

from pixeltwin.llm.shingles import IDF_SLOTS, inverse_document_frequencies
from tests.support import create_df


def test_idf_weights_are_collected_as_one_byte_per_slot(spark):
    texts = create_df(spark, text=["one two three four five"] * 300)
    tracemalloc.start()
    try:
        weights = inverse_document_frequencies(texts, 5)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 6 * IDF_SLOTS
    unseen_weight = round(16 * (1 + np.log(403 / 103)))
    assert dict(zip(*np.unique(weights, return_counts=True))) == {
        16: 1,
        unseen_weight: IDF_SLOTS - 1,
    }
    assert np.array_equal(
        inverse_document_frequencies(texts.limit(0), 5), np.full(IDF_SLOTS, 16)
    )
