"""Tests for exact nearest-neighbour search on high-dimensional vectors, where cell pruning is ineffective."""

from math import inf

import numpy as np
import pytest

from pixeltwin.operators import neighbours
from pixeltwin.operators.points import Points
from tests.support import assert_same_rows, create_df, explain_plan, count_shuffled_rows
from tests.test_close_pairs import brute_force_neighbours


def make_points(spark, matrix: np.ndarray) -> Points:
    return Points.of(create_df(spark, id=range(len(matrix)), embedding=matrix.tolist()))


@pytest.fixture
def many_probes(monkeypatch):
    for name, value in {
        "SCANNED_PROBES": 0,
        "CELL_ROWS": 16,
        "BLOCK_PROBES": 150,
    }.items():
        monkeypatch.setattr(neighbours, name, value, raising=False)


def test_probes_are_not_replicated_to_every_cell(spark, many_probes):
    probes, corpus = np.split(np.random.default_rng(1).normal(size=(1_900, 64)), [300])
    inputs = (make_points(spark, probes), make_points(spark, corpus))
    actual = []
    n_shuffled = count_shuffled_rows(
        spark,
        lambda: actual.extend(neighbours.find_exact_neighbours(*inputs, k=3).collect()),
    )
    assert_same_rows(actual, brute_force_neighbours(probes, corpus, 3))
    assert n_shuffled < len(probes) * len(corpus) / neighbours.CELL_ROWS / 2


def test_uses_cells_when_pruning_is_effective(spark, many_probes):
    rng = np.random.default_rng(2)
    corpus = make_points(
        spark,
        np.repeat(rng.normal(size=(30, 3)) * 50, 30, axis=0)
        + rng.normal(size=(900, 3)),
    )
    assert "FlatMapCoGroupsInArrow" in explain_plan(
        neighbours.find_exact_neighbours(corpus, corpus, k=3)
    )


@pytest.mark.parametrize("scanned_probes", [0, neighbours.SCANNED_PROBES])
def test_handles_null_and_duplicate_ids_ties_distance_limits_and_empty_corpus(
    spark, monkeypatch, scanned_probes
):
    monkeypatch.setattr(neighbours, "SCANNED_PROBES", scanned_probes)
    monkeypatch.setattr(neighbours, "CELL_ROWS", 4)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    probes = Points.of(
        create_df(session, id=[1, 2, 2, 3], embedding=[[0.0, 0.0]] * 3 + [[9.0, 0.0]])
    )
    urls = ["b", "a", "a", None, *(f"z{n:02}" for n in range(20))]
    corpus = Points.of(
        create_df(
            session,
            id=urls,
            embedding=[[0.0, 1.0]] * 3 + [[0.0, 0.0]] + [[6.0, 0.0]] * 20,
        )
    )
    near_hits = [
        (i, url, distance, rank)
        for i in (1, 2, 2)
        for url, distance, rank in [(None, 0, 1), ("a", 1, 2), ("a", 1, 3)]
    ]
    far_hits = [(3, f"z{n:02}", 9, n + 1) for n in range(3)]
    for distance_limit, expected in [(inf, near_hits + far_hits), (1, near_hits)]:
        actual = neighbours.find_exact_neighbours(probes, corpus, 3, distance_limit)
        assert_same_rows(
            actual,
            [(i, url, float(distance), rank) for i, url, distance, rank in expected],
        )
    assert neighbours.find_exact_neighbours(
        probes, Points.of(corpus.rows.filter("id = 'none'")), 3
    ).isEmpty()
