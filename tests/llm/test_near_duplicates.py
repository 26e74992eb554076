"""Tests for near-duplicate signatures, linking and clustering against an all-pairs reference."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from clientlens.llm import jobs
from clientlens.llm.dart_minhash import Shingles, compute_signatures
from clientlens.llm.linking import find_connected_components, link_within_groups
from clientlens.llm.near_duplicates import (
    MatchingConfig,
    find_dissimilar_nodes,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    assign_doc_ids,
    generate_text,
    read_table_rows,
)
from tests.support.compare import assert_rows, collect_sorted_rows


def compute_shingle_weights(text, width=5):
    words = (text or "").encode().lower().split()
    counts = Counter(
        tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))
    )
    return {shingle: 1 + math.log(n) for shingle, n in counts.items()}


def similarity(a, b):
    intersection = sum(min(a[shingle], b[shingle]) for shingle in a.keys() & b.keys())
    return intersection and intersection / (
        sum(a.values()) + sum(b.values()) - intersection
    )


def groups_of(n_nodes, edges):
    components = [{n} for n in range(n_nodes)]
    for a, b in edges:
        merged = components[a] | components[b]
        for node in merged:
            components[node] = merged
    return components


def brute_force_near_duplicates(rows):
    weights = [compute_shingle_weights(text) for _, text in rows]
    pairs = combinations(range(len(rows)), 2)
    clusters = groups_of(
        len(rows),
        ((a, b) for a, b in pairs if similarity(weights[a], weights[b]) >= 0.8),
    )
    cluster_doc_ids = [
        {rows[member][0] for member in cluster} - {None} for cluster in clusters
    ]
    return [
        (row[0], min(doc_ids, default=None), len(cluster))
        for row, doc_ids, cluster in zip(rows, cluster_doc_ids, clusters)
    ]


def mutate_text(text, seed, n_changes):
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), n_changes):
        words[index] = f"new{seed}"
    return " ".join(words)


@pytest.mark.parametrize(
    "texts",
    [
        ("a a a a a a b", "a b b c"),
        ("a", "a a"),
        (generate_text(1, 3000, 900), generate_text(1, 1200, 900)),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(texts):
    signature_a, signature_b = compute_signatures(Shingles.of(pa.array(texts), 1), 4096)
    exact_similarity = similarity(*(compute_shingle_weights(text, 1) for text in texts))
    assert (signature_a == signature_b).mean() == pytest.approx(
        exact_similarity, abs=0.03
    )


def test_signature_is_independent_of_other_texts_in_block():
    texts = pa.array([generate_text(1, 9), None, generate_text(2, 4000)])
    individual_signatures = [
        compute_signatures(Shingles.of(texts[n : n + 1], 5), 64) for n in range(3)
    ]
    assert (
        compute_signatures(Shingles.of(texts, 5), 64)
        == np.vstack(individual_signatures)
    ).all()


def test_connected_components_of_long_path_and_random_edges(spark):
    rng = random.Random(5)
    path = rng.sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *(tuple(rng.choices(range(60, 200), k=2)) for _ in range(70)),
    ]
    expected = [
        (n, min(component))
        for n, component in enumerate(groups_of(200, edges))
        if n != min(component)
    ]
    assert_rows(
        find_connected_components(spark.createDataFrame(edges, "node long, root long")),
        expected,
    )


def test_linking_preserves_connectivity_across_blocks_of_large_group(spark):
    # A clique, a chain attached to it through a single node, and isolated pairs.
    values = [
        *[0] * 60,
        *range(1, 12),
        *(n + offset for n in range(20, 200, 5) for offset in (0, 1)),
    ]
    rows = [(7, node, str(value)) for node, value in enumerate(values)]

    def build_within_one_matcher(payloads):
        numbers = np.array(payloads.to_pylist(), int)
        return lambda index, candidates: abs(numbers[candidates] - numbers[index]) <= 1

    members_df = spark.createDataFrame(rows, "group long, node long, payload string")
    edges = (
        p
        for p in combinations(range(len(rows)), 2)
        if abs(values[p[0]] - values[p[1]]) <= 1
    )
    expected = [
        (n, min(component))
        for n, component in enumerate(groups_of(len(rows), edges))
        if n != min(component)
    ]
    assert_rows(
        find_connected_components(
            link_within_groups(members_df, build_within_one_matcher, block_bytes=6)
        ),
        expected,
    )


def test_dissimilar_nodes_are_not_compared_with_each_other(spark):
    # Every third node links to the hub, the only node not flagged as dissimilar (`aloof`).
    rows = [(7, node, str(node), node > 0) for node in range(600)]
    n_comparisons, n_payload_copies = (
        spark.sparkContext.accumulator(0) for _ in range(2)
    )

    def build_hub_matcher(payloads):
        numbers = np.array(payloads.to_pylist(), int)
        n_payload_copies.add(len(numbers))

        def is_linked(index, candidates):
            n_comparisons.add(len(candidates))
            endpoints = numbers[index], numbers[candidates]
            return (np.minimum(*endpoints) == 0) & (np.maximum(*endpoints) % 3 == 0)

        return is_linked

    members_df = spark.createDataFrame(
        rows, "group long, node long, payload string, aloof boolean"
    )
    result_df = find_connected_components(
        link_within_groups(members_df, build_hub_matcher, block_bytes=6)
    )
    assert_rows(result_df, [(node, 0) for node in range(3, 600, 3)])
    assert n_comparisons.value < 3 * len(rows) and n_payload_copies.value < 4 * len(
        rows
    )


def test_node_is_dissimilar_when_over_one_ninth_of_shingles_are_unique(spark):
    # The template has 80 shingles. Two texts that add 10 each are exactly at the threshold.
    template = generate_text(1, 84)
    rows = assign_doc_ids(
        f"{template} {generate_text(10 + n, size)}"
        for n, size in enumerate([0, 10, 10, 11, 30])
    )
    members_df = spark.createDataFrame(
        [*rows, rows[3], (9, "")], "node long, payload string"
    )
    assert_rows(find_dissimilar_nodes(members_df), [(3,), (4,), (9,)])


def test_finds_all_near_duplicates_among_templated_texts(spark):
    template = generate_text(1, 84)
    texts = [
        f"{template} {generate_text(seed, 9 + seed % 20)}" for seed in range(10, 210)
    ]
    rows = assign_doc_ids([*texts, *(f"{text} again" for text in texts[::25])])
    result_df = near_duplicate_classes(
        create_documents_df(spark, rows), MatchingConfig(block_bytes=2000, crowd=10)
    )
    assert_rows(result_df, brute_force_near_duplicates(rows))


@pytest.mark.parametrize(
    "matching",
    [
        MatchingConfig(),
        MatchingConfig(block_bytes=2000),
        MatchingConfig(block_bytes=2000, crowd=2),
    ],
)
def test_clusters_match_brute_force(spark, matching):
    base_text = generate_text(1, 150)
    shared_prefix = generate_text(2, 80)
    long_text = generate_text(3, 60_000)
    texts = [
        *(mutate_text(base_text, seed, 1 + seed % 4) for seed in range(70)),
        *(
            f"{shared_prefix} {generate_text(seed, 5 + seed % 30)}"
            for seed in range(100, 150)
        ),
        *(
            base_text.upper(),
            "x",
            "X ",
            long_text,
            mutate_text(long_text, 1, 500),
            *EDGE_CASE_TEXTS,
        ),
        # Sharing 40 of 50 shingles is exactly at the threshold; sharing 39 is below it.
        *(
            generate_text(4, 54),
            generate_text(4, 44),
            generate_text(5, 54),
            generate_text(5, 43),
        ),
    ]
    rows = [
        *assign_doc_ids(texts),
        (3, texts[3]),
        (3, generate_text(6, 30)),
        (None, base_text),
        (None, generate_text(7, 30)),
    ]
    assert_rows(
        near_duplicate_classes(create_documents_df(spark, rows), matching),
        brute_force_near_duplicates(rows),
    )


def test_deduplication_keeps_one_unchanged_row_per_cluster(spark):
    a, b, c = (generate_text(seed, 200) for seed in range(3))
    rows = [
        (5, a),
        (2, mutate_text(a, 1, 1)),
        (None, a),
        (7, b),
        (7, b),
        (2, c),
        (None, "z"),
        (9, None),
    ]
    docs_df = create_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(
        create_documents_df(spark, [rows[1], *rows[4:]])
    )


def test_empty_input(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).count() == 0


def test_job_matches_brute_force(spark, small_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(small_dir, "documents")
    ]
    assert_rows(
        jobs.near_duplicate_classes(spark, small_dir), brute_force_near_duplicates(rows)
    )
