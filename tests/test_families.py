import random
from collections import defaultdict

from pixeltwin.operators import families, graph
from pixeltwin.operators.archive import searchable_hashes
from pixeltwin.sources.tables import read_table
from tests import datasets
from tests.brute_force import BruteForce
from tests.support import assert_same_rows, create_df, to_sorted_tuples


def random_ids(count: int) -> list[int]:
    return random.Random(1).sample(range(-(2**60), 2**60), count)


def test_finds_connected_components_of_long_chains_and_stars(spark, monkeypatch):
    monkeypatch.setattr(graph, "TASK_EDGES", 200)
    ids = random_ids(4000)
    chain = ids[:2500]
    star = ids[2500:3500]
    pair_nodes = ids[3500:]
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, star[0]) for leaf in star[1:]),
        *zip(pair_nodes[::2], pair_nodes[1::2]),
    ]
    src, dst = zip(*edges)
    nodes_by_component = defaultdict(list)
    for node, component in to_sorted_tuples(
        graph.connected_components(create_df(spark, a=src, b=dst), len(edges))
    ):
        nodes_by_component[component].append(node)
    expected = [chain, star, *zip(pair_nodes[::2], pair_nodes[1::2])]
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )


def test_hop_counts_are_exact_for_components_too_large_for_one_task(spark, monkeypatch):
    monkeypatch.setattr(graph, "TASK_EDGES", 1100)
    ids = random_ids(1200)
    clique = ids[:100]
    chain = ids[99:1100]
    cycle = ids[1100:]
    edges = [(x, y, clique[0]) for i, x in enumerate(clique) for y in clique[:i]]
    edges += [(x, y, clique[0]) for x, y in zip(chain, chain[1:])]
    edges += [(cycle[i - 1], node, cycle[0]) for i, node in enumerate(cycle)]
    src, dst, root = zip(*edges)
    expected = [(node, 1) for node in clique[1:-1]] + [
        (node, i) for i, node in enumerate(chain, 1)
    ]
    expected += [(node, min(i, len(cycle) - i)) for i, node in enumerate(cycle) if i]
    assert_same_rows(
        graph.compute_hop_counts(create_df(spark, a=src, b=dst, root=root), len(edges)),
        expected,
    )


def test_traces_originals_in_dense_cluster_without_materializing_all_pairs(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(families, "CROWD_ROWS", 128)
    rng = random.Random(2)
    base_hash = rng.getrandbits(1024)
    cluster = [
        datasets.flip_random_bits(
            base_hash, rng.choice([2, 4, 5, 6, 8, 9, 12]), 1024, rng
        )
        for _ in range(1500)
    ]
    values = [
        datasets.flip_random_bits(cluster[0], 10, 1024, rng),
        *cluster,
        *datasets.make_related_hashes(1024, 20, rng),
    ]
    rows = [
        (seq, f"{seq}.JPEG", 32, f"{value:0256x}", datasets.timestamp_at(0))
        for seq, value in enumerate(values)
    ]
    data_dir = datasets.write(tmp_path, {"archive_hashes": rows})
    archive = read_table(spark, data_dir, "archive_hashes")
    assert_same_rows(
        families.trace_original_urls(archive), BruteForce(data_dir).trace_originals()
    )
    assert families.LinkGraph.of(
        searchable_hashes(archive), 10
    ).edges.n_rows < 10 * len(values)
