import math
import struct
import tracemalloc
import zlib
from collections import Counter
from functools import cache

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    generate_text,
    read_sample_rows,
)
from wickworks.llm import queries
from wickworks.llm.lattice import Lattice, read_piece_scores
from wickworks.llm.likelihood import score_documents


@pytest.fixture(scope="module")
def pieces():
    return read_piece_scores()


def reference_expected_counts(words, piece_probs):
    expected_counts = Counter()
    for word in words:
        spans = [
            (start, stop)
            for start in range(len(word))
            for stop in range(start + 1, len(word) + 1)
        ]
        edges = [
            (start, stop, piece_probs[word[start:stop]])
            for start, stop in spans
            if word[start:stop] in piece_probs
        ]
        forward = [1.0] + [0.0] * len(word)
        backward = [0.0] * len(word) + [1.0]
        for start, stop, prob in edges:
            forward[stop] += forward[start] * prob
        for start, stop, prob in reversed(edges):
            backward[start] += prob * backward[stop]
            expected_counts[word[start:stop]] += (
                forward[start] * prob * backward[stop] / forward[-1]
            )
    return expected_counts


def reference_fit(word_counts, pieces):
    initial_weights = Counter(
        {piece: math.exp(score) for piece, score in pieces.items()}
    )
    whole_word_pieces = [
        b" " + word
        for word, count in word_counts.items()
        if count > 1 and len(word) <= 15
    ]
    initial_weights.update(
        {piece: 1 / len(whole_word_pieces) for piece in whole_word_pieces}
    )
    total_weight = initial_weights.total()
    piece_probs = prior = {
        piece: weight / total_weight for piece, weight in initial_weights.items()
    }
    for _ in range(2):
        expected_counts = reference_expected_counts(
            [b" " + word for word in word_counts], piece_probs
        )
        total = expected_counts.total() + 1000
        piece_probs = {
            piece: (expected_counts[piece] + 1000 * prior_prob) / total
            for piece, prior_prob in prior.items()
        }
    return piece_probs


def brute_force_scores(rows, pieces, is_training):
    @cache
    def marginal_prob(suffix):
        split_points = [
            i for i in range(1, len(suffix) + 1) if suffix[:i] in piece_probs
        ]
        return (
            sum(
                piece_probs[suffix[:i]] * marginal_prob(suffix[i:])
                for i in split_points
            )
            if suffix
            else 1.0
        )

    def word_prob(word):
        backoff_mass = (0.75 * len(word_counts) + 1) * marginal_prob(b" " + word)
        return (max(token_counts[word] - 0.75, 0) + backoff_mass) / (
            total_tokens - token_counts[None] + 1
        )

    tokenized_docs = [
        (doc_id, [*(text or "").encode().lower().split(), None])
        for doc_id, text in rows
        if doc_id is not None
    ]
    token_counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if is_training(doc_id)
        for token in tokens
    )
    total_tokens = token_counts.total()
    word_counts = {word: count for word, count in token_counts.items() if word}
    piece_probs = reference_fit(word_counts, pieces)
    eos_prob = (token_counts[None] + 1) / (total_tokens + 2)
    return [
        pytest.approx(
            (
                doc_id,
                len(tokens),
                sum(token in token_counts for token in tokens),
                total_tokens,
                sum(
                    math.log10(
                        (token_counts[token] + 1)
                        / (total_tokens + len(token_counts) + 1)
                    )
                    for token in tokens
                ),
                sum(
                    math.log10(word_prob(word) * (1 - eos_prob)) for word in tokens[:-1]
                )
                + math.log10(eos_prob),
            ),
            rel=1e-9,
        )
        for doc_id, tokens in sorted(tokenized_docs, key=lambda row: row[0])
    ]


def test_query_matches_brute_force(spark, sample, pieces):
    def is_training(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 7 != 2

    rows = sorted(queries.document_likelihoods(spark, sample).collect())
    assert all(row.held_out != is_training(row.doc_id) for row in rows)
    expected = brute_force_scores(
        read_sample_rows(sample, "documents", "doc_id", "text"), pieces, is_training
    )
    assert [(row.doc_id, *row[2:]) for row in rows] == expected


@pytest.mark.parametrize(
    "common_words, trained_below", [(0, 10), (40, 22), (10_000, 0)]
)
def test_edge_case_rows_across_broadcast_vocabulary_sizes(
    spark, pieces, common_words, trained_below
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(8, generate_text(1, 50).title())] * 2,
        (None, "a"),
    ]
    rows += [(21, generate_text(2, 30_000)), (22, generate_text(3, 99))]
    scores_df = score_documents(
        create_corpus_df(spark, rows),
        pieces,
        col("doc_id") < trained_below,
        common_words,
    )
    assert list(map(tuple, sorted(scores_df.collect()))) == brute_force_scores(
        rows, pieces, lambda doc_id: doc_id < trained_below
    )


def test_held_out_docs_score_near_baseline_and_do_not_affect_training(spark, pieces):
    def score_held_out_doc(rows):
        scores_df = score_documents(
            create_corpus_df(spark, rows), pieces, col("doc_id") > 1
        )
        return scores_df.filter("doc_id = 1").first()

    rows = [(doc_id, generate_text(doc_id, 1000)) for doc_id in range(1, 30)]
    result = score_held_out_doc(rows)
    assert 1.15 * result.base_score < result.score < 0
    assert score_held_out_doc(
        [*rows, (0, generate_text(1, 1000) + " qxzj" * 500)]
    ).score == pytest.approx(result.score, rel=1e-12)


@pytest.mark.parametrize("slab_bytes", [7, 40, 1000])
def test_expected_counts_match_forward_backward_reference(pieces, slab_bytes):
    words = [
        "a",
        "internationalization" * 3,
        "日本語の文章",
        *generate_text(0, 40).split(),
    ]
    encoded_words = [f" {word}".encode() for word in words]
    chunks = [
        word[offset : offset + slab_bytes]
        for word in encoded_words
        for offset in range(0, len(word), slab_bytes)
    ]
    expected = reference_expected_counts(
        chunks, {piece: math.exp(score) for piece, score in pieces.items()}
    )
    actual = Lattice(pieces).expected_uses(pa.array(words), slab_bytes)
    assert actual.tolist() == pytest.approx(
        [expected[piece] for piece in pieces], rel=1e-9
    )


def test_marginal_sums_over_all_segmentations():
    piece_probs = {b" ": 0.1, b"a": 0.2, b"b": 0.3, b" a": 0.15, b"ab": 0.25}
    lattice = Lattice({piece: math.log(prob) for piece, prob in piece_probs.items()})
    short_log_prob, long_log_prob = lattice.log_marginals(pa.array(["ab", "b" * 5000]))
    assert math.exp(short_log_prob) == pytest.approx(
        0.1 * 0.2 * 0.3 + 0.15 * 0.3 + 0.1 * 0.25
    )
    assert long_log_prob == pytest.approx(math.log(0.1) + 5000 * math.log(0.3))


@pytest.mark.parametrize("slab_bytes", [1, 5, 17, 1000])
def test_marginal_is_independent_of_chunk_size(pieces, slab_bytes):
    def reference_log_marginal(word):
        forward = [1.0]
        for stop in range(1, len(word) + 1):
            forward.append(
                sum(
                    forward[start] * math.exp(pieces.get(word[start:stop], -math.inf))
                    for start in range(stop)
                )
            )
        return math.log(forward[-1])

    words = [
        "internationalization" * 3,
        "-" * 90,
        "a",
        "日本語の文章",
        *generate_text(0, 40).split(),
    ]
    actual = Lattice(pieces).log_marginals(pa.array(words), slab_bytes)
    assert actual.tolist() == pytest.approx(
        [reference_log_marginal(f" {word}".encode()) for word in words], rel=1e-12
    )


def test_text_without_spaces_uses_bounded_memory():
    lattice = Lattice({b" ": -1.0, b"a": -2.0, b"b": -3.0, b"ab": -4.0})
    repeats = 2_000_000
    words = pa.array(["ab" * repeats])
    tracemalloc.start()
    (log_marginal,) = lattice.log_marginals(words)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert log_marginal == pytest.approx(
        -1 + repeats * math.log(math.exp(-5) + math.exp(-4))
    )
    assert peak_bytes < 32 * 2**20


def test_preserves_scores_from_unigram_model_file(tmp_path):
    def encode_field(payload):
        return b"\x0a" + bytes([len(payload)]) + payload

    def encode_piece(text, prob, piece_type=1):
        return encode_field(
            encode_field(text.encode())
            + struct.pack("<BfBB", 0x15, math.log(prob), 0x18, piece_type)
        )

    # Synthetic vocabulary in the SentencePiece model format. Piece type 2 marks the unknown token.
    piece_probs = {"\N{LOWER ONE EIGHTH BLOCK}a": 0.4, "b": 0.3, "B": 0.2, "ab": 0.1}
    path = tmp_path / "unigram.model"
    path.write_bytes(
        encode_piece("<unk>", 1, piece_type=2)
        + b"".join(encode_piece(*entry) for entry in piece_probs.items())
    )
    scores = read_piece_scores(str(path))
    assert [
        math.exp(scores[piece] - scores[b"ab"]) for piece in (b" a", b"b")
    ] == pytest.approx([4, 5])


def test_piece_probabilities_sum_to_one_and_cover_every_byte(pieces):
    assert sum(map(math.exp, pieces.values())) == pytest.approx(1)
    assert all(bytes([byte]) in pieces for byte in range(256))
    english_log_prob, gibberish_log_prob = Lattice(pieces).log_marginals(
        pa.array(["language", "qxzjvkwq"])
    )
    assert english_log_prob > gibberish_log_prob


def test_empty_corpus(spark, pieces):
    assert (
        score_documents(create_corpus_df(spark, []), pieces, lit(True)).collect() == []
    )
