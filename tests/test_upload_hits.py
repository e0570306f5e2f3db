import re

from pixeltwin.plans.sharded_index import index_hashes, load_shards, find_upload_hits
from pixeltwin.runtime import materialize
from tests.support import explain_plan, count_shuffled_rows
from tests.test_hash_tiles import (
    create_decimal_hash_df,
    create_hex_hash_df,
    make_rounded_hash_cluster,
)


def test_hits_are_ranked_before_joining_wide_string_columns(
    spark, tmp_path, checkpointed_plans
):
    index = index_hashes(
        create_decimal_hash_df(spark, hashes := make_rounded_hash_cluster(50, 2)),
        str(tmp_path / "index"),
    )
    uploads_df = materialize(
        create_hex_hash_df(spark, hashes[:5], "upload_id").drop("hash_size")
    )
    hits_df = find_upload_hits(uploads_df, *load_shards(spark, index.location))
    top_hits = sorted(
        (row.upload_id, int(row.dhash)) for row in hits_df.collect() if row.rank == 1
    )
    assert top_hits == list(enumerate(hashes[:5]))
    window_inputs = re.findall(
        r"\) Window\nInput.*", "\n".join([explain_plan(hits_df), *checkpointed_plans])
    )
    assert window_inputs and not any(
        re.search("dhash|hash_hex|url", columns) for columns in window_inputs
    )


def test_upload_batch_search_does_not_shuffle_all_hits(spark, tmp_path):
    index = index_hashes(
        create_decimal_hash_df(spark, make_rounded_hash_cluster(2_000, 2)),
        str(tmp_path / "index"),
    )
    uploads_df = materialize(
        create_hex_hash_df(spark, make_rounded_hash_cluster(120, 1), "upload_id").drop(
            "hash_size"
        )
    )
    n_shuffled = count_shuffled_rows(
        spark,
        lambda: find_upload_hits(
            uploads_df, *load_shards(spark, index.location)
        ).collect(),
    )
    assert n_shuffled < 120 * 2_000 / 4
