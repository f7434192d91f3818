import random
from itertools import combinations, pairwise

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from matchflow.llm.components import connected_components
from matchflow.llm.queries import simhash_classes
from matchflow.llm.simhash import (
    drop_near_duplicates,
    find_hamming_neighbors,
    cluster_near_duplicates,
    simhash,
)
from matchflow.sources.tables import create_small_dataframe
from tests.helpers import assert_same_rows, collect_rows, read_table_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    generate_text,
    create_text_df,
    with_conflicting_columns,
)


def signed(number):
    return number - (number >> 63 << 64)


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1)) if words
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_near_duplicates(rows):
    fingerprints = [fingerprint(text) for _, text in rows]
    clusters = [{i} for i in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        if (fingerprints[left] ^ fingerprints[right]).bit_count() <= 4:
            merged = clusters[left] | clusters[right]
            for i in merged:
                clusters[i] = merged
    member_ids = [
        [rows[i][0] for i in cluster if rows[i][0] is not None] for cluster in clusters
    ]
    return [
        (row[0], fp, min(ids, default=None))
        for row, fp, ids in zip(rows, fingerprints, member_ids)
    ]


def generate_near_duplicate_chain(count):
    """Yield documents that each differ from the previous by one word, so the first and last are dissimilar."""
    rng = random.Random(3)
    words = generate_text(3, 600).split()
    for doc_id in rng.sample(range(count), count):
        words[rng.randrange(len(words))] = f"new{doc_id}"
        yield doc_id, " ".join(words)


def test_single_shingle_simhash_matches_spark_xxhash64(spark):
    hashes_match = simhash(F.col("text")) == F.xxhash64(F.lit("one two É"))
    assert create_text_df(spark, [(1, " One\tTWO\nÉ")]).select(hashes_match).first()[0]


def test_clustering_and_deduplication_match_brute_force(spark, as_if_large):
    rows = [
        *generate_near_duplicate_chain(120),
        *((doc_id, generate_text(5, 30)) for doc_id in range(200, 260)),
        *EDGE_CASE_ROWS,
    ]
    corpus = with_conflicting_columns(
        create_text_df(spark, rows), "fingerprint", "node", "component_id"
    )
    expected = [
        (doc_id, signed(fp), cluster_id)
        for doc_id, fp, cluster_id in brute_force_near_duplicates(rows)
    ]
    assert_same_rows(cluster_near_duplicates(corpus), expected)
    deduplicated_df = drop_near_duplicates(corpus)
    assert deduplicated_df.columns == corpus.columns
    canonical_rows = {
        row
        for row, (doc_id, _, cluster_id) in zip(rows, expected)
        if doc_id == cluster_id
    }
    assert_same_rows(deduplicated_df.select("doc_id", "text"), list(canonical_rows))


@pytest.mark.parametrize("distance, segments", [(4, 2), (4, 3), (0, None), (7, None)])
def test_splitting_skewed_buckets_preserves_all_pairs(
    spark, as_if_large, distance, segments
):
    rng = random.Random(distance)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    bit_flips = (rng.sample(range(64), rng.randrange(6)) for _ in range(600))
    fingerprints = {
        rng.choice(centres) ^ sum(1 << bit for bit in bits) for bits in bit_flips
    }
    nodes = create_small_dataframe(
        spark, [(signed(fp),) for fp in fingerprints], "node bigint"
    )
    adjacency_rows = collect_rows(
        find_hamming_neighbors(nodes, distance, segments, block_size=8)
    )
    actual_pairs = {
        frozenset((node, neighbor))
        for node, neighbors in adjacency_rows
        for neighbor in neighbors
    }
    expected_pairs = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= distance
    )
    assert actual_pairs == {frozenset(map(signed, pair)) for pair in expected_pairs}
    # Entries are hash-partitioned into blocks, so the block size of 8 is only an average.
    assert all(len(neighbors) <= 24 for _, neighbors in adjacency_rows)


def test_connected_components_converges_on_long_paths_and_large_stars(
    spark, as_if_large
):
    path = random.Random(1).sample(range(-200, 200), 400)
    edges = [*pairwise(path), *((5_000, leaf) for leaf in range(1_000, 3_000))]
    adjacency_df = create_small_dataframe(
        spark, [(a, [b]) for a, b in edges], "node bigint, partners array<bigint>"
    )
    expected = [
        *((node, -200) for node in path),
        *((leaf, 1_000) for leaf in range(1_000, 3_000)),
    ]
    assert_same_rows(
        connected_components(adjacency_df.repartition(8)), [*expected, (5_000, 1_000)]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_text_df(spark, [])).count() == 0


def test_query_matches_brute_force(spark, data_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(data_dir, "documents")
    ]
    expected = [
        (doc_id, f"{fp:016x}", cluster_id)
        for doc_id, fp, cluster_id in brute_force_near_duplicates(rows)
    ]
    assert_same_rows(simhash_classes(spark, data_dir), expected)
