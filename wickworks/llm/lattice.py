"""Marginal word probabilities under a unigram subword model, summed over all segmentations (Kudo, 2018)."""

import os
from collections import defaultdict
from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from wickworks.llm.chunks import chunk_slices, get_bytes_and_offsets, mark_run_starts

DEFAULT_VOCABULARY = "piece_bpe_32k.model"
# Zipf-Mandelbrot offset, which keeps the top few ranks from taking most of the probability mass.
RANK_OFFSET = 10
BLOCK_BYTES = 2**16


def read_piece_scores(path: str | None = None) -> dict[bytes, float]:
    """Read the natural log probability of each piece from a SentencePiece model, by default in ``TOKENIZER_DIR``.

    Unigram scores are already log probabilities. BPE scores are ranks and are converted to probabilities with
    Zipf's law. BPE models list single characters after all merges, so those are ranked separately.

    The result is meant for lowercased words with a leading space: pieces that differ only in ASCII case are merged,
    and pieces with any other whitespace are dropped. Every byte is a piece, so every word has a nonzero probability.
    """
    model = SentencePieceProcessor(
        model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    ids = [
        i
        for i in range(len(model))
        if not any(is_special(i) for is_special in special_checks)
    ]
    pieces = model.id_to_piece(ids)
    scores = np.array(model.get_score(ids))
    probs = np.exp(scores)
    if (scores == scores.round()).all():
        is_single_char = np.array([len(piece) == 1 for piece in pieces])
        for mask in (is_single_char, ~is_single_char):
            probs[mask] = 1 / (np.arange(mask.sum()) + RANK_OFFSET)
    piece_probs = defaultdict(float)
    for piece, prob in zip(pieces, probs):
        normalized = piece.replace("\N{LOWER ONE EIGHTH BLOCK}", " ").encode().lower()
        if normalized.removeprefix(b" ") == b"".join(normalized.split()):
            piece_probs[normalized] += prob
    piece_probs = {bytes([byte]): probs.min() for byte in range(256)} | piece_probs
    return dict(
        zip(
            piece_probs,
            np.log(
                np.array(list(piece_probs.values())) / sum(piece_probs.values())
            ).tolist(),
        )
    )


class Lattice:
    """An array-backed trie of pieces, for vectorized matching at every position of many words."""

    def __init__(self, piece_scores: Mapping[bytes, float]):
        prefixes = {
            piece[:length] for piece in piece_scores for length in range(len(piece) + 1)
        }
        nodes = {
            prefix: node
            for node, prefix in enumerate(
                sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
            )
        }
        # This node order leaves the keys sorted, so a node's ID is the index of its key.
        self.keys = np.array(
            [
                256 * nodes[prefix[:-1]] + prefix[-1] if prefix else -1
                for prefix in nodes
            ]
        )
        self.scores = np.array([piece_scores.get(prefix, -np.inf) for prefix in nodes])
        self.piece_nodes = np.array([nodes[piece] for piece in piece_scores])
        self.longest = max(map(len, piece_scores))

    def log_marginals(
        self, words: pa.Array, block_bytes: int = BLOCK_BYTES
    ) -> np.ndarray:
        """Compute the natural log probability of each word, with a leading space, using the forward algorithm.

        Every segmentation passes through each *cut point*, a position that no piece spans, so a word's probability
        is the product over the sublattices between its cut points. Words are processed in blocks, carrying the last
        forward values over to the next block, so working memory stays bounded even for text without spaces.
        """
        data, offsets = get_bytes_and_offsets(_prepend_space(words))
        log_probs = np.zeros(len(words))
        carry = np.zeros(1)
        for block_start in range(0, len(data), block_bytes):
            start = block_start + 1 - len(carry)
            stop = min(block_start + block_bytes, len(data))
            window = data[start : stop + self.longest]
            word_idx = (
                np.searchsorted(offsets, start + np.arange(len(window)), side="right")
                - 1
            )
            first, last, nodes = self._pieces_in(
                window, np.minimum(offsets[word_idx + 1] - start, len(window))
            )
            forward, cut_points = _forward_pass(
                first, last, self.scores[nodes], carry, stop - start + 1
            )
            np.add.at(log_probs, word_idx[cut_points - 1], forward[cut_points])
            forward[cut_points] = 0.0
            carry = forward[-self.longest :]
        return log_probs

    def expected_uses(
        self, words: pa.Array, block_bytes: int = BLOCK_BYTES
    ) -> np.ndarray:
        """Compute each piece's expected count over all segmentations of the words, in ``piece_scores`` order.

        Each occurrence is weighted by its posterior probability within its sublattice, using the forward-backward
        algorithm. Words longer than ``block_bytes`` are counted block by block to bound working memory.
        """
        prefixed_words = _prepend_space(words)
        counts = np.zeros(len(self.keys))
        for chunk in chunk_slices(prefixed_words, block_bytes):
            data, offsets = get_bytes_and_offsets(prefixed_words[chunk])
            # Only the first word of a chunk can be longer than a block.
            for start, stop in pairwise(
                [*range(0, offsets[1], block_bytes), len(data)]
            ):
                size = stop - start
                word_ends = offsets[
                    np.searchsorted(offsets, np.arange(start, stop), side="right")
                ]
                first, last, nodes = self._pieces_in(
                    data[start:stop], np.minimum(word_ends, stop) - start
                )
                scores = self.scores[nodes]
                forward, fwd_cuts = _forward_pass(
                    first, last, scores, np.zeros(1), size + 1
                )
                backward, bwd_cuts = _forward_pass(
                    size - 1 - last, size - 1 - first, scores, np.zeros(1), size + 1
                )
                log_normalizer = np.repeat(
                    forward[fwd_cuts], np.diff(fwd_cuts, prepend=0)
                )[last]
                forward[fwd_cuts] = backward[bwd_cuts] = 0.0
                posteriors = np.exp(
                    forward[first] + scores + backward[size - 1 - last] - log_normalizer
                )
                counts += np.bincount(nodes, posteriors, len(counts))
        return counts[self.piece_nodes]

    def _pieces_in(self, data: np.ndarray, word_ends: np.ndarray) -> list[np.ndarray]:
        """Return the first byte index, last byte index and trie node of every piece occurrence."""
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        depth = 0
        matches = []
        while len(starts):
            keys = 256 * nodes + data[starts + depth]
            nodes = np.searchsorted(self.keys, keys, side="right") - 1
            is_active = self.keys[nodes] == keys
            is_terminal = is_active & (self.scores[nodes] > -np.inf)
            matches.append(
                (starts[is_terminal], starts[is_terminal] + depth, nodes[is_terminal])
            )
            depth += 1
            is_active &= starts + depth < word_ends[starts]
            starts = starts[is_active]
            nodes = nodes[is_active]
        return [np.concatenate(column) for column in zip(*matches)]


def _prepend_space(words: pa.Array) -> pa.Array:
    return pc.binary_replace_slice(words.cast(pa.binary()), 0, 0, b" ")


def _forward_pass(
    first: np.ndarray,
    last: np.ndarray,
    scores: np.ndarray,
    initial: np.ndarray,
    n_positions: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each position's log probability since the previous cut point, and the cut points after ``initial``.

    ``initial`` holds the forward values of the leading positions. Every other value is the sum, over the pieces
    ending there, of the piece's probability times the value at its start. All sublattices advance together, one
    byte per step.
    """
    opened, closed = (
        np.bincount(bound + 1, minlength=n_positions)[:n_positions]
        for bound in (first, last)
    )
    is_cut_point = np.cumsum(opened - closed) == 0
    is_cut_point[: len(initial)] = False
    sublattice_start = np.maximum.accumulate(is_cut_point * np.arange(n_positions))
    pending = np.flatnonzero((last + 1 >= len(initial)) & (last + 1 < n_positions))
    steps = last[pending] - sublattice_start[last[pending]]
    order = np.argsort(steps, kind="stable")
    first, last, scores = (
        first[pending[order]],
        last[pending[order]],
        scores[pending[order]],
    )
    # Append a log(1) sentinel as the source value for pieces that start at a cut point.
    forward = np.concatenate(
        [initial, np.full(n_positions - len(initial), -np.inf), [0.0]]
    )
    sources = np.where(is_cut_point[first], n_positions, first)
    targets = last + 1
    for start, stop in pairwise(
        [*np.flatnonzero(mark_run_starts(steps[order])).tolist(), len(order)]
    ):
        np.logaddexp.at(
            forward,
            targets[start:stop],
            forward[sources[start:stop]] + scores[start:stop],
        )
    return forward[:-1], np.flatnonzero(is_cut_point)
