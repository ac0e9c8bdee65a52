import numpy as np
import pytest
from xxhash import xxh64_intdigest

from shoptrail.llm.queries import simhash_groups
from shoptrail.llm.simhash import drop_near_duplicates, group_near_duplicates
from shoptrail.llm.vantage_points import find_spanning_edges
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    ascii_lower,
    ascii_words,
    assert_clashing_columns_preserved,
    documents,
    generate_prose,
    with_clashing_columns,
)
from tests.support import assert_rows_equal


def reference_fingerprint(text):
    words = ascii_words(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def label_connected_components(n_nodes, edges):
    """Label each of ``n_nodes`` nodes with the smallest node ID in its connected component."""
    parents = list(range(n_nodes))

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return [find_root(node) for node in range(n_nodes)]


def all_near_pairs(points, radius):
    for a, point in enumerate(points):
        for b in np.flatnonzero(
            np.bitwise_count(points[:a] ^ point) <= radius
        ).tolist():
            yield a, b


def brute_force_groups(rows):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    points = np.array([reference_fingerprint(text) for _, text in rows], np.uint64)
    roots = label_connected_components(len(rows), all_near_pairs(points, 3))
    return [
        (rows[n][0], f"{points[n]:016x}", rows[root][0]) for n, root in enumerate(roots)
    ]


@pytest.mark.parametrize("radius", [0, 3, 6])
def test_vantage_point_tree_components_match_brute_force(spark, radius):
    rng = np.random.default_rng(radius)

    def flip_random_bits(point, n_flips, n_low_bits=64):
        return point ^ sum(
            1 << int(bit) for bit in rng.choice(n_low_bits, n_flips, replace=False)
        )

    points = rng.integers(0, 2**64, 6000, np.uint64).tolist()
    points += [flip_random_bits(point, rng.integers(1, 9)) for point in points[:4000]]
    # Add a dense cluster sharing the same upper 32 bits, then a long chain.
    points += [
        flip_random_bits(points[0], rng.integers(1, 9), n_low_bits=32)
        for _ in range(1500)
    ]
    for _ in range(500):
        points.append(flip_random_bits(points[-1], 3))
    points = np.unique(np.array([*points, 0, 2**64 - 1], np.uint64))
    signed_points = points.view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(
        [(point,) for point in signed_points], "fingerprint bigint"
    )
    index_by_point = {point: n for n, point in enumerate(signed_points)}
    edge_rows = find_spanning_edges(fingerprints_df, len(points), radius).collect()
    edges = [(index_by_point[a], index_by_point[b]) for a, b in edge_rows]
    expected = label_connected_components(len(points), all_near_pairs(points, radius))
    assert label_connected_components(len(points), edges) == expected


def test_sample_corpus_groups_match_brute_force(spark, sample_data, sample_rows):
    groups_df = simhash_groups(spark, sample_data).drop("component_size")
    assert_rows_equal(groups_df, brute_force_groups(sample_rows))


def test_groups_edge_case_rows_and_large_near_duplicate_cluster(spark, as_if_huge):
    near_duplicates = [
        (100 + n, f"{generate_prose(0, 300)} {n % 150}") for n in range(300)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *near_duplicates,
        (7, "TWO  words"),
        (8, "two\nwords"),
        (9, "É"),
        (10, "é"),
    ]
    groups_df = group_near_duplicates(with_clashing_columns(documents(spark, rows)))
    assert_rows_equal(
        groups_df.select("doc_id", "fingerprint", "component_id"),
        brute_force_groups(rows),
    )


def test_keeps_exactly_one_row_per_group(spark):
    rows = [*EDGE_CASE_ROWS, (7, "NO ID AT ALL"), (None, "only this one")]
    deduplicated_df = drop_near_duplicates(
        with_clashing_columns(documents(spark, rows))
    )
    dropped_rows = {(2, ""), (3, " \t\n\r "), (None, "No id at all")}
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"), list(set(rows) - dropped_rows)
    )
    assert_clashing_columns_preserved(deduplicated_df)
