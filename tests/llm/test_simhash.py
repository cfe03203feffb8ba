import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    generate_text,
    read_sample_rows,
)
from wickworks.llm import queries
from wickworks.llm.components import label_connected_components
from wickworks.llm.simhash import (
    drop_near_duplicates,
    compute_fingerprints,
    link_fingerprints,
    near_duplicate_groups,
)
from wickworks.session import create_literal_df


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 4] for i in range(max(1, len(words) - 3))] if words else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_components(fingerprints, max_distance):
    ids = np.array(list(fingerprints))
    values = np.array(list(fingerprints.values()), np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    components = ids
    while (
        (min_labels := np.where(adjacency, components, ids.max()).min(axis=1))
        != components
    ).any():
        components = min_labels
    return dict(zip(ids.tolist(), components.tolist()))


def test_query_matches_brute_force(spark, sample):
    rows_by_id = {
        row.doc_id: row for row in queries.near_duplicates(spark, sample).collect()
    }
    texts = read_sample_rows(sample, "documents", "doc_id", "text")
    assert len(rows_by_id) == len(texts)
    assert all(
        rows_by_id[doc_id].fingerprint == f"{reference_fingerprint(text):016x}"
        for doc_id, text in texts
    )
    expected = brute_force_components(
        {doc_id: int(row.fingerprint, 16) for doc_id, row in rows_by_id.items()}, 4
    )
    assert {doc_id: row.component_id for doc_id, row in rows_by_id.items()} == expected
    assert len(set(expected.values())) < len(expected)


def test_edge_case_fingerprints_match_reference(spark):
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                "One two",
                "a b c d",
                "A b\vc d e",
                "a a a a a a b",
                generate_text(0, 70_000),
            ]
        )
    )
    actual = compute_fingerprints(
        create_corpus_df(spark, [*rows, (None, "no id")])
    ).collect()
    assert [value % 2**64 for _, value in sorted(actual)] == [
        reference_fingerprint(text) for _, text in rows
    ]


@pytest.mark.parametrize("distance", [0, 1, 4])
def test_dense_clusters_and_chains_with_small_tiles(spark, distance):
    rng = random.Random(distance)

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    values = [flip_random_bits(2**64 - 1, rng.randrange(7)) for _ in range(300)] + [
        0
    ] * 50
    for _ in range(400):
        values.append(
            flip_random_bits(values[-1], rng.choice([distance] * 9 + [distance + 1]))
        )
    fingerprints = dict(zip(rng.sample(range(-500, 500), len(values)), values))
    rows = [
        (doc_id, value - (value >> 63 << 64)) for doc_id, value in fingerprints.items()
    ]
    components_df = link_fingerprints(
        create_literal_df(spark, rows, "doc_id long, fingerprint long"),
        distance,
        tile_side=8,
    )
    assert {
        row.doc_id: row.component_id for row in components_df.collect()
    } == brute_force_components(fingerprints, distance)


def test_skewed_bucket_with_large_tiles(spark):
    rng = random.Random(0)

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(42), num_bits))

    random_values = [rng.getrandbits(42) for _ in range(1200)]
    values = [
        *random_values,
        *[flip_random_bits(value, rng.choice([4, 5])) for value in random_values],
    ]
    fingerprints = dict(
        enumerate(values + [flip_random_bits(0, rng.randrange(6)) for _ in range(1500)])
    )
    components_df = link_fingerprints(
        create_literal_df(spark, fingerprints.items(), "doc_id long, fingerprint long")
    )
    assert {
        row.doc_id: row.component_id for row in components_df.collect()
    } == brute_force_components(fingerprints, 4)


def test_long_path_forms_single_component(spark):
    edges = [*[(node, node + 1) for node in range(300)], (1000, 1001)]
    labels = dict(
        label_connected_components(
            create_literal_df(spark, edges, "a long, b long")
        ).collect()
    )
    assert len(labels) == 303 and len({labels[node] for node in range(301)}) == 1
    assert labels[1000] == labels[1001] != labels[0]


def test_star_graphs_merge_only_when_they_share_a_leaf(spark):
    edges = [
        *[(hub, hub + leaf) for hub in (0, 1000, 2000) for leaf in range(1, 500)],
        (1000, 7),
        (7, 1000),
        (0, 0),
    ]
    labels = dict(
        label_connected_components(
            create_literal_df(spark, edges, "a long, b long")
        ).collect()
    )
    assert len(labels) == 1500 and len(set(labels.values())) == 2
    assert all((label == labels[0]) == (node < 2000) for node, label in labels.items())


def test_keeps_one_row_per_near_duplicate_group(spark):
    text = generate_text(1, 5000)
    other_text = generate_text(2, 50)
    rows = [
        (3, text),
        (3, text),
        (4, text.upper()),
        (5, f"{text} more"),
        (6, other_text),
        (7, None),
        (8, ""),
        (None, "x"),
    ]
    docs = create_corpus_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(deduplicated_df.select("doc_id", "text").collect()) == [
        (3, text),
        (6, other_text),
        (7, None),
    ]


def test_empty_corpus(spark):
    assert near_duplicate_groups(create_corpus_df(spark, [])).collect() == []
