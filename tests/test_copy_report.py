import random

import pytest

from pixeltwin.operators import ownership, skew
from tests.support import assert_same_rows, create_df, count_shuffled_rows
from tests.test_crowds import make_hash_cluster


def get_actual_and_expected_report(
    spark, owned: list[tuple[str, int]], unowned: list[int]
):
    values = [*(value for _, value in owned), *unowned]
    urls = [f"pool/{n}-a" if n < len(owned) else f"web/{n}" for n in range(len(values))]
    archive = create_df(
        spark,
        seq=range(len(values)),
        url=urls,
        hash_hex=[f"{value:0256x}" for value in values],
    )
    owners = create_df(
        spark,
        image_uid=map(str, range(len(owned))),
        owner_id=[owner for owner, _ in owned],
    )
    expected = []
    for owner in {owner for owner, _ in owned}:
        owner_hashes = [value for owner_id, value in owned if owner_id == owner]
        distances = [
            min((value ^ owner_hash).bit_count() for owner_hash in owner_hashes)
            for value in values
        ]
        expected.append(
            (
                owner,
                len(owner_hashes),
                sum(d <= 10 for d in distances) - len(owner_hashes),
                distances.count(0) - len(owner_hashes),
            )
        )
    return (
        ownership.build_copy_report(
            archive.selectExpr("*", "32 AS hash_size"), owners
        ).collect(),
        expected,
    )


def test_shared_placeholder_hash_avoids_quadratic_shuffle(spark):
    placeholder_hash = random.Random(0).getrandbits(1024)
    owned = [(f"O{n}", placeholder_hash) for n in range(700)]
    n_shuffled = count_shuffled_rows(
        spark,
        lambda: assert_same_rows(
            *get_actual_and_expected_report(spark, owned, make_hash_cluster(700, 1))
        ),
    )
    assert n_shuffled < 700 * 700 / 10


@pytest.mark.parametrize("n_flags", [2, 63])
def test_copy_matching_multiple_hashes_is_counted_once_per_owner(
    spark, monkeypatch, n_flags
):
    monkeypatch.setattr(skew, "GROUP_ROWS", 200)
    monkeypatch.setattr(ownership, "_FLAGS", ownership._FLAGS[:n_flags])
    rng = random.Random(1)
    values = make_hash_cluster(60, 1)
    owned = [
        (f"O{rng.randrange(40)}", rng.choice(values[: rng.choice([5, 60])]))
        for _ in range(120)
    ]
    assert_same_rows(
        *get_actual_and_expected_report(spark, owned, make_hash_cluster(30, 2))
    )
