import duckdb
import numpy as np
import pyarrow as pa

from pixeltwin.llm import block_search, queries
from pixeltwin.llm.block_search import find_nearest_neighbours
from tests.support import assert_same_rows, explain_plan

SCHEMA = "vec_id long, embedding array<float>, score string"


def make_vectors_df(spark, rows):
    return spark.createDataFrame([(*row, "extra") for row in rows], SCHEMA)


def test_neighbours_match_reference_sql(spark, sample_dir):
    result_df = queries.embedding_neighbours(spark, sample_dir)
    assert (
        result_df.schema.simpleString()
        == "struct<query_id:bigint,rank:int,vec_id:bigint,score:double>"
    )
    assert "Cartesian" not in explain_plan(
        result_df
    ) and "NestedLoop" not in explain_plan(result_df)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        assert_same_rows(
            result_df, pa.table(connection.sql(queries.EMBEDDING_NEIGHBOURS_SQL))
        )


def test_multi_block_search_matches_brute_force_with_duplicates_and_dense_cluster(
    spark, monkeypatch
):
    for name, value in {
        "BLOCK_COMPONENTS": 800,
        "TILE_QUERIES": 7,
        "TILE_VECTORS": 16,
    }.items():
        monkeypatch.setattr(block_search, name, value)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(600, 16)) * rng.choice([1e-20, 1, 1e20], (600, 1))
    vectors[::3], vectors[1::6] = vectors[0], 1 + 1e-3 * rng.normal(size=(100, 16))
    vectors = vectors.astype(np.float32).astype(np.float64)
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    expected = []
    for query_id in range(0, 600, 5):
        scores = (vectors * vectors[query_id]).sum(axis=1) / (norms * norms[query_id])
        top_k = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ][:5]
        expected += [
            (query_id, rank, vec_id, float(scores[vec_id]))
            for rank, vec_id in enumerate(top_k, start=1)
        ]
    vectors_df = make_vectors_df(spark, enumerate(vectors.tolist()))
    assert_same_rows(
        find_nearest_neighbours(vectors_df.filter("vec_id % 5 = 0"), vectors_df, 5),
        expected,
    )


def test_prunes_duplicates_that_cannot_win_tie_break(monkeypatch):
    scored_ids = []
    original_offer = block_search._offer

    def spy_offer(query_tile, vector_tile, *args):
        scored_ids.extend(vector_tile.ids.tolist())
        original_offer(query_tile, vector_tile, *args)

    monkeypatch.setattr(block_search, "_offer", spy_offer)
    block = pa.table(
        {"id": range(999, -1, -1), "vector": [[0.0, 1.0]] + [[2.0, 0.0]] * 999}
    )
    result = block_search._search_blocks(block.take([1, 999]), block, 2)
    assert_same_rows(result, [(998, 0, 1.0), (998, 1, 1.0), (0, 1, 1.0), (0, 2, 1.0)])
    assert sorted(scored_ids) == [0, 1, 2, 999]


def test_cosine_bounds_are_valid_and_tight():
    vectors = np.random.default_rng(2).normal(size=(300, 64)) ** 3
    (tile,) = block_search._iter_quantized_tiles(
        pa.table({"id": range(300), "vector": vectors.tolist()}), 300
    )
    normalised = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    lower, upper = block_search._cosine_bounds(tile, tile)
    assert (
        (lower <= normalised @ normalised.T).all()
        and (normalised @ normalised.T <= upper).all()
        and (upper - lower).max() < 0.08
    )


def test_handles_invalid_vectors_duplicates_and_empty_input(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (-2, [0.0, 3.0]),
        (None, [1.0, 0.0]),
        (3, [1.0, 0.0, 0.0]),
    ]
    vectors_df = make_vectors_df(spark, [*rows, *enumerate(invalid_vectors, start=10)])
    assert_same_rows(
        find_nearest_neighbours(vectors_df, vectors_df, 5),
        [(1, 1, -2, 0.0), (-2, 1, 1, 0.0)],
    )
    assert find_nearest_neighbours(vectors_df, vectors_df.limit(0), 5).count() == 0
    assert find_nearest_neighbours(vectors_df.limit(0), vectors_df, 5).count() == 0
