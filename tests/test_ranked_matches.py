from pixeltwin.operators.search import find_ranked_range_hits
from tests.support import assert_same_rows
from tests.test_fan_out import largest_partition_fraction, make_skewed_search_tables


def test_ranked_range_hits_are_spread_across_partitions(spark, monkeypatch):
    hits = find_ranked_range_hits(*make_skewed_search_tables(spark, monkeypatch))
    assert_same_rows(
        hits.select("request_id", "rank"),
        [(n, rank + 1) for n in range(250) for rank in range(250)],
    )
    assert largest_partition_fraction(hits) < 0.4
