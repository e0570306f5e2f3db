import numpy as np

from pixeltwin.operators.quality import count_rounding_errors
from tests.support import assert_same_rows, count_shuffled_rows
from tests.test_hash_tiles import create_hex_hash_df, make_rounded_hash_cluster


def test_false_positives_are_counted_without_shuffling_pairs(spark):
    rng, report = np.random.default_rng(1), []
    probe_hashes, archive_hashes = (
        [
            high_bits | int.from_bytes(rng.bytes(117))
            for high_bits in make_rounded_hash_cluster(1_000, seed)
        ]
        for seed in (1, 2)
    )
    requests = create_hex_hash_df(spark, probe_hashes, "request_id")
    archive = create_hex_hash_df(spark, archive_hashes, "seq")
    n_shuffled = count_shuffled_rows(
        spark, lambda: report.extend(count_rounding_errors(requests, archive).collect())
    )
    probe_prefixes, archive_prefixes = (
        np.uint64([value >> 940 for value in values])
        for values in (probe_hashes, archive_hashes)
    )
    false_positive_counts = np.count_nonzero(
        np.bitwise_count(probe_prefixes[:, None] ^ archive_prefixes) <= 10, axis=1
    ).tolist()
    assert_same_rows(
        report,
        [
            (request_id, 0, n, n, 0)
            for request_id, n in enumerate(false_positive_counts)
        ],
    )
    assert n_shuffled < sum(false_positive_counts) / 10
