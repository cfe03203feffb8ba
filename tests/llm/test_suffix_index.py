import hashlib
import random
import re
from collections import Counter
from functools import partial

import pyarrow as pa
import pytest

from tests.comparing import get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    finely_divided,
    generate_text,
    read_sample_rows,
)
from wickworks.llm import queries
from wickworks.llm.suffix_index import SuffixIndex, remove_repeats
from wickworks.llm.suffixes import sparse_suffix_array


def brute_force_remove_repeats(rows, window):
    """Map each document ID to its length in bytes, removed spans and retained bytes."""
    texts = {
        doc_id: (text or "").encode() for doc_id, text in rows if doc_id is not None
    }
    window_counts = Counter(
        hash(text[offset : offset + window])
        for text in texts.values()
        for offset in range(len(text) - window + 1)
    )
    expected = {}
    for doc_id, text in texts.items():
        duplicate_mask = bytearray(len(text))
        for offset in range(len(text) - window + 1):
            if window_counts[hash(text[offset : offset + window])] > 1:
                duplicate_mask[offset : offset + window] = b"\1" * window
        retained_bytes = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        expected[doc_id] = (
            len(text),
            [match.span() for match in re.finditer(b"\1+", duplicate_mask)],
            retained_bytes,
        )
    return expected


def assert_matches_brute_force(cleaned_df, rows, window):
    expected = brute_force_remove_repeats(rows, window)
    actual = sorted(
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in cleaned_df.collect()
    )
    assert actual == sorted(
        (doc_id, *expected[doc_id]) for doc_id, _ in rows if doc_id is not None
    )


def test_repeated_passages_matches_brute_force(spark, sample):
    expected = brute_force_remove_repeats(
        read_sample_rows(sample, "documents", "doc_id", "text"), 200
    )
    assert sorted(queries.repeated_passages(spark, sample).collect()) == [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, (n_bytes, spans, retained_bytes) in sorted(expected.items())
    ]


def test_handles_edge_case_texts_and_repeats_at_length_threshold(spark):
    exact_text = generate_text("a", 60)[:200]
    short_text = generate_text("b", 60)[:199]
    split_text = generate_text("c", 80)[:300]
    long_text = generate_text("d", 40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"1{exact_text}1",
            f"2{exact_text}2",
            exact_text,
            f"3{short_text}3",
            f"4{short_text}4",
            short_text,
            short_text,
        ),
        *(
            split_text[:150],
            split_text[150:],
            split_text,
            "z" * 200,
            "y" * 201,
            "é" * 5000,
            "abc" * 67 + "ab",
        ),
        *(
            generate_text(period, 40)
            + generate_text(period, 60)[:period] * (900 // period)
            + "."
            for period in (1, 7, 90, 160, 230)
        ),
        *(long_text + long_text[65_400:65_900], f"5{long_text[131_000:131_201]}5"),
    ]
    rows = [
        *enumerate(texts),
        *[(-1, generate_text("e", 25_000))] * 2,
        (None, split_text),
        *[(99, f"6{short_text}")] * 2,
    ]
    assert_matches_brute_force(
        remove_repeats(create_corpus_df(spark, rows), batches=3), rows, 200
    )


def test_high_frequency_seeds_are_compared_across_tasks(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, "".join(rng.choices("ab", k=rng.randrange(90))))
        for doc_id in range(150)
    ]
    with finely_divided(spark, partitions=5, batch_rows=16):
        cleaned_df = remove_repeats(
            create_corpus_df(spark, rows), window=18, batches=2, seed_bytes=8, crowd=4
        )
        assert_matches_brute_force(cleaned_df, rows, 18)


def test_logarithmic_level_merging_preserves_matches(spark):
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 30)} {generate_text(f'shared {doc_id % 3}', 30)}",
        )
        for doc_id in range(6)
    ]
    with SuffixIndex(spark, window=60, seed_bytes=16) as index:
        level_sizes = []
        for row in rows:
            index.add(create_corpus_df(spark, [row]))
            level_sizes.append([level.batches for level in index.levels])
        assert level_sizes == [[1], [1, 1], [2, 1], [2, 1, 1], [4, 1], [4, 1, 1]]
        assert "Exchange" not in get_physical_plan(index._merge_scan(index.levels[-1]))
        cleaned_df = index.without_repeats(create_corpus_df(spark, rows))
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("suffix_level")
    ]
    assert_matches_brute_force(cleaned_df, rows, 60)


def test_persisted_index_resumes_after_failed_and_replayed_batches(spark, tmp_path):
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 30)} {generate_text(f'shared {doc_id % 2}', 30)}",
        )
        for doc_id in range(3)
    ]
    open_index = partial(
        SuffixIndex, spark, window=60, seed_bytes=16, home=f"{tmp_path}/kept index"
    )
    with open_index() as index:
        index.add(create_corpus_df(spark, rows[:1]))
        index.add(create_corpus_df(spark, rows[1:2]))
        with pytest.raises(Exception, match="cut off"):
            index.add(
                create_corpus_df(spark, rows).selectExpr(
                    "doc_id", "string(raise_error('cut off')) AS text"
                )
            )
    with finely_divided(spark, partitions=2), open_index() as index:
        assert [level.batches for level in index.levels] == [1, 1]
        index.add(create_corpus_df(spark, rows[1:]))
        assert "Exchange" not in get_physical_plan(index._merge_scan(index.levels[-1]))
    with open_index() as index:
        assert [level.batches for level in index.levels] == [2, 1]
        assert_matches_brute_force(
            index.without_repeats(create_corpus_df(spark, rows)), rows, 60
        )
    with pytest.raises(ValueError, match="windows of 60"):
        open_index(window=80)


def test_suffixes_are_sorted_and_contexts_cover_each_window_once():
    text = generate_text(0, 30_000).encode()
    suffixes = sparse_suffix_array(
        pa.record_batch({"doc_id": [7], "text": [text]}), 200, 48
    )
    assert suffixes["seed"].to_pylist() == sorted(suffixes["seed"].to_pylist())
    contexts = zip(suffixes["start"], suffixes["length"])
    window_offsets = [
        offset
        for start, length in contexts
        for offset in range(start, start + length - 199)
    ]
    assert sorted(window_offsets) == list(range(len(text) - 199))
    assert len(suffixes["start"]) < len(text) / 50


def test_suffix_array_stays_sparse_for_periodic_text():
    assert (
        len(
            sparse_suffix_array(
                pa.record_batch({"doc_id": [7], "text": [b"a" * 10**6]}), 200, 48
            )["start"]
        )
        < 10**4
    )


def test_empty_corpus_returns_no_rows(spark):
    assert remove_repeats(create_corpus_df(spark, []), batches=1).collect() == []


def test_rejects_seed_longer_than_window(spark):
    with pytest.raises(ValueError):
        SuffixIndex(spark, window=20, seed_bytes=21)
