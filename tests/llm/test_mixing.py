from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import desc

from tests.llm.corpora import EDGE_CASE_TEXTS, create_corpus_df, read_sample_rows
from wickworks.llm import queries
from wickworks.llm.mixing import allocate_capped_targets, mix_sources, permute_indices

SOURCE_DOCS_SCHEMA = "doc_id long, text string, source string"


def make_numbered_words(doc_id, count):
    return " ".join(f"{doc_id}.{position}" for position in range(count))


def test_query_meets_source_targets_to_nearest_word(spark, sample):
    sizes = Counter()
    for text, source in read_sample_rows(sample, "documents", "text", "source"):
        sizes[source] += len(text.encode().split())
    weights, targets = {
        source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted(sizes))
    }, {}
    while weights:
        rate = (1.5 * sizes.total() - sum(targets.values())) / sum(weights.values())
        capped_targets = {
            source: 2 * sizes[source]
            for source, weight in weights.items()
            if rate * weight > 2 * sizes[source]
        }
        targets |= capped_targets or {
            source: rate * weight for source, weight in weights.items()
        }
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
    mixture_pdf = queries.source_mix(spark, sample).toPandas()
    assert (mixture_pdf["taken"] <= 2 * mixture_pdf["size"]).all()
    for source, source_pdf in mixture_pdf.groupby("source"):
        assert source_pdf["size"].sum() == sizes[source] and set(
            source_pdf["source_size"]
        ) == {sizes[source]}
        assert source_pdf["target"].to_numpy() == pytest.approx(targets[source])
        assert abs(source_pdf["taken"].sum() - targets[source]) <= 0.5 + 1e-6


def test_capped_source_excess_is_redistributed_by_weight():
    assert allocate_capped_targets(
        120, [3, 1, 2, 0], [30, 1000, 1000, 1000]
    ) == pytest.approx([30, 30, 60, 0])
    assert allocate_capped_targets(120, [3, 1, 2], [30, 1000, 50]) == pytest.approx(
        [30, 40, 50]
    )
    assert allocate_capped_targets(120, [1, 1], [0, 10]) == [0, 10]


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_permutation_is_valid_and_depends_on_key(size):
    first_perm, second_perm = (
        permute_indices(
            np.arange(size), np.full(size, size), np.full(size, key)
        ).tolist()
        for key in (0, 1)
    )
    assert sorted(first_perm) == sorted(second_perm) == list(range(size))
    assert size < 10 or sorted(first_perm) != first_perm != second_perm


def test_blocks_match_mixture_plan_regardless_of_partitioning(spark):
    rows = [
        (
            doc_id,
            make_numbered_words(doc_id, 1 + doc_id * 7 % 45),
            "ab"[doc_id % 3 == 0],
        )
        for doc_id in range(300)
    ]
    docs = create_corpus_df(spark, rows, SOURCE_DOCS_SCHEMA)

    def collect_blocks(docs):
        mixture = mix_sources(docs, {"a": 1, "b": 1}, block_words=8, shard_blocks=10)
        return sorted(mixture.blocks(docs).collect())

    blocks = collect_blocks(docs)
    assert blocks == collect_blocks(docs.orderBy(desc("doc_id")).coalesce(1))
    assert all(block.n_words == len(block.text.split()) for block in blocks)
    assert sum(block.n_words != 8 for block in blocks) <= 3
    shard_sizes = Counter(block.shard for block in blocks)
    assert [block[:2] for block in blocks] == [
        (shard, slot) for shard, n in shard_sizes.items() for slot in range(n)
    ]
    assert len(shard_sizes) > 64 and set(shard_sizes.values()) <= {9, 10, 11}
    assert (
        len(
            set(
                Counter(block.shard for block in blocks if block.source == "a").values()
            )
        )
        > 3
    )
    for block in blocks:
        assert all(
            segment in rows[doc_id][1]
            for doc_id, segment in zip(
                block.doc_ids, block.text.split("\n"), strict=True
            )
        )
    total_words = sum(len(text.split()) for _, text, _ in rows)
    for source, expected_counts in (("a", {1}), ("b", {1, 2})):
        word_counts = Counter(
            word
            for block in blocks
            if block.source == source
            for word in block.text.split()
        )
        assert (
            abs(word_counts.total() - total_words / 2) <= 0.5
            and set(word_counts.values()) == expected_counts
        )


def test_edge_case_rows(spark):
    rows = [(doc_id, text, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(20, make_numbered_words(20, 50_000), "long")] * 2
    rows += [(21, "", "empty"), (22, "a b", "unlisted"), (None, "a", "x")]
    docs = create_corpus_df(spark, rows, SOURCE_DOCS_SCHEMA)
    mixture = mix_sources(docs, {None: 1, "long": 1, "empty": 1})
    edge_case_word_count = sum(
        len((text or "").encode().split()) for text in EDGE_CASE_TEXTS
    )
    targets = {
        None: 2 * edge_case_word_count,
        "long": 50_002 - edge_case_word_count,
        "empty": 0,
        "unlisted": 0,
    }
    assert mixture.documents.count() == len(EDGE_CASE_TEXTS) + 3
    assert dict(mixture.documents.select("source", "target").collect()) == targets
    words_per_source = dict(
        mixture.blocks(docs).groupBy("source").sum("n_words").collect()
    )
    assert words_per_source == {
        source: target for source, target in targets.items() if target
    }


def test_empty_corpus(spark):
    docs = create_corpus_df(spark, [], SOURCE_DOCS_SCHEMA)
    assert queries.build_standard_mixture(docs).blocks(docs).collect() == []
