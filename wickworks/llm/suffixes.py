"""Executor-side routines for the suffix index: suffix sampling, sorting and window comparison.

A *window* is a substring of the minimum repeat length. Its *anchor* is its minimizer (Roberts et al., 2004): a
position determined only by its bytes, so identical windows have anchors at the same offset. The *seed* is the
prefix of the suffix starting at the anchor, and lies within the window. Consecutive windows that share an anchor
form that anchor's *context*, and every window of a text belongs to exactly one context.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from wickworks.llm.chunks import (
    get_bytes_and_offsets,
    expand_run_lengths,
    mark_run_starts,
)

SUFFIXES_SCHEMA = "seed binary, copy int, shared boolean, context long, doc_id long, start int, length int"
SPANS_SCHEMA = "doc_id long, start int, stop int"
MATCH_RESULTS_SCHEMA = "route long, doc_id long, start int, first int, last int, names array<long>, offsets array<int>"

BLOCK_SIZE = 2**16
POSITION_MASK = np.uint64(2**24 - 1)
# Odd multiplier for Fibonacci hashing: 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def sparse_suffix_array(docs: pa.RecordBatch, window: int, seed_bytes: int) -> dict:
    """Return the suffixes at the anchor positions of a document batch, sorted bytewise by seed.

    ``copy`` is a suffix's index among those with the same seed, and ``shared`` flags seeds with multiple suffixes.
    ``context`` is a hash of the ``length`` bytes beginning at ``start``.
    """
    data, boundaries = get_bytes_and_offsets(docs["text"])
    blocks = [
        _find_block_contexts(data, boundaries, block_start, window, seed_bytes)
        for block_start in range(0, len(data) - window + 1, BLOCK_SIZE)
    ]
    doc_idx, starts, stops, anchors = _merge_split_contexts(
        np.hstack([np.empty((4, 0), np.int64), *blocks])
    )
    context_texts = map(
        memoryview(data).__getitem__, map(slice, starts.tolist(), stops.tolist())
    )
    hashes = np.fromiter(map(xxh3_64_intdigest, context_texts), np.uint64).view(
        np.int64
    )
    # Periodic text repeats a context every period. Keeping the first, last and one per window covers the same bytes.
    is_run_start = mark_run_starts(doc_idx, hashes)
    keep_idx = np.flatnonzero(
        is_run_start
        | np.roll(is_run_start, -1)
        | mark_run_starts((starts - boundaries[doc_idx]) // window)
    )
    seeds = _sliding_byte_view(data, f"S{seed_bytes}")
    order = keep_idx[np.argsort(seeds[anchors[keep_idx]], kind="stable")]
    seeds = seeds[anchors[order]]
    run_lengths = np.diff(np.flatnonzero(mark_run_starts(seeds)), append=len(seeds))
    run_idx, copy_idx = expand_run_lengths(run_lengths)
    return {
        "seed": pa.Array.from_buffers(
            pa.binary(seed_bytes), len(seeds), [None, pa.py_buffer(seeds)]
        ),
        "copy": copy_idx,
        "shared": run_lengths[run_idx] > 1,
        "context": hashes[order],
        "doc_id": docs["doc_id"].to_numpy()[doc_idx[order]],
        "start": (starts - boundaries[doc_idx])[order],
        "length": (stops - starts)[order],
    }


def compare_windows(contexts: pa.RecordBatch, window: int) -> dict:
    """Find duplicate windows in contexts that share a seed by sorting their hashes and comparing neighbors.

    Returns the ``first`` and ``last`` duplicate window offsets for each context with duplicates. Seeds split across
    multiple ``parts`` need a second pass, so the hashes (``names``) and ``offsets`` of their distinct windows are
    also emitted. These use one shuffle key (``route``) per part, and equal hashes get the same key.
    """
    data, boundaries = get_bytes_and_offsets(contexts["text"])
    seeds = contexts["seed"].to_numpy()
    num_parts = contexts["parts"].to_numpy()
    context_idx, offsets = expand_run_lengths(
        (np.diff(boundaries) - window + 1).clip(min=0)
    )
    hashes = _rolling_reduce(_sliding_byte_view(data, "<u8"), window - 7, _hash_pair)[
        boundaries[context_idx] + offsets
    ].view(np.int64)
    is_distinct, is_duplicate = _mark_distinct_and_duplicates(
        hashes, seeds[context_idx]
    )
    resolved_idx, first, last = _get_offset_bounds(
        context_idx[is_duplicate], offsets[is_duplicate]
    )

    pending_idx = np.flatnonzero(is_distinct & (num_parts > 1)[context_idx])
    shuffle_keys = (
        seeds[context_idx[pending_idx]]
        + hashes[pending_idx] % num_parts[context_idx[pending_idx]]
    )
    order = np.lexsort((shuffle_keys, context_idx[pending_idx]))
    pending_idx = pending_idx[order]
    shuffle_keys = shuffle_keys[order]
    run_starts = np.flatnonzero(mark_run_starts(context_idx[pending_idx], shuffle_keys))
    list_offsets = np.concatenate(
        [run_starts, np.full(len(resolved_idx) + 1, len(pending_idx))]
    )
    row_idx = np.concatenate([context_idx[pending_idx[run_starts]], resolved_idx])
    sentinels = np.full(len(run_starts), -1)
    return {
        # Resolved rows only pass through the next stage, so any shuffle key that avoids skew works.
        "route": np.concatenate(
            [
                shuffle_keys[run_starts],
                seeds[resolved_idx] ^ contexts["doc_id"].to_numpy()[resolved_idx],
            ]
        ),
        "doc_id": contexts["doc_id"].take(row_idx),
        "start": contexts["start"].take(row_idx),
        "first": np.concatenate([sentinels, first]),
        "last": np.concatenate([sentinels, last]),
        "names": pa.ListArray.from_arrays(list_offsets, hashes[pending_idx]),
        "offsets": pa.ListArray.from_arrays(
            list_offsets, offsets[pending_idx].astype(np.int32)
        ),
    }


def repeated_spans(verdicts: pa.RecordBatch, window: int) -> dict:
    """Return spans resolved by ``compare_windows``, plus spans of windows with duplicate hashes within a ``route``."""
    first = verdicts["first"].to_numpy()
    last = verdicts["last"].to_numpy()
    parent_idx = verdicts["names"].value_parent_indices().to_numpy()
    hashes, offsets = (
        verdicts[column].flatten().to_numpy() for column in ("names", "offsets")
    )
    _, is_duplicate = _mark_distinct_and_duplicates(
        hashes, verdicts["route"].to_numpy()[parent_idx]
    )
    resolved_idx = np.flatnonzero(first >= 0)
    match_bounds = _get_offset_bounds(parent_idx[is_duplicate], offsets[is_duplicate])
    row_idx, first, last = np.hstack(
        [(resolved_idx, first[resolved_idx], last[resolved_idx]), match_bounds]
    )
    starts = verdicts["start"].to_numpy()[row_idx]
    return {
        "doc_id": verdicts["doc_id"].take(row_idx),
        "start": starts + first,
        "stop": starts + last + window,
    }


def _mark_distinct_and_duplicates(
    hashes: np.ndarray, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks selecting, per group, one occurrence of each hash and all occurrences of duplicated hashes."""
    order = np.argsort(hashes)
    is_run_start = mark_run_starts(hashes[order], groups[order])
    is_distinct, is_duplicate = np.empty((2, len(hashes)), bool)
    is_distinct[order], is_duplicate[order] = is_run_start, ~(
        is_run_start & np.roll(is_run_start, -1)
    )
    return is_distinct, is_duplicate


def _get_offset_bounds(
    context_idx: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each context's index and first and last offsets. Its windows all overlap, so they form one span."""
    is_run_start = mark_run_starts(context_idx)
    return (
        context_idx[is_run_start],
        offsets[is_run_start],
        offsets[np.roll(is_run_start, -1)],
    )


def _find_block_contexts(
    data: np.ndarray,
    boundaries: np.ndarray,
    block_start: int,
    window: int,
    seed_bytes: int,
) -> np.ndarray:
    """Return the document index, start, stop and anchor of each context whose windows start in the given block."""
    ranks = (
        _sliding_byte_view(
            data[block_start : block_start + BLOCK_SIZE + window - 1], "<u8"
        )
        ^ HASH_MULTIPLIER
    ) * HASH_MULTIPLIER
    ranks = ranks & ~POSITION_MASK | np.arange(len(ranks), dtype=np.uint64)
    num_windows = len(ranks) + 8 - window
    anchors = (
        _rolling_reduce(ranks, window - seed_bytes + 1, np.minimum)[:num_windows]
        & POSITION_MASK
    )
    local_boundaries = (
        boundaries[
            np.searchsorted(boundaries, block_start) : np.searchsorted(
                boundaries, block_start + num_windows + window
            )
        ]
        - block_start
    )
    split_points = np.concatenate(
        [
            np.flatnonzero(mark_run_starts(anchors)),
            local_boundaries,
            local_boundaries - window + 1,
            [num_windows],
        ]
    )
    split_points = np.unique(split_points.clip(0, num_windows))
    starts = block_start + split_points[:-1]
    stops = block_start + split_points[1:] + window - 1
    doc_idx = np.searchsorted(boundaries, starts, side="right") - 1
    is_within_doc = stops <= boundaries[doc_idx + 1]
    return np.stack(
        [
            doc_idx,
            starts,
            stops,
            block_start + anchors[split_points[:-1]].astype(np.int64),
        ]
    )[:, is_within_doc]


def _merge_split_contexts(contexts: np.ndarray) -> np.ndarray:
    """Merge contexts split at block boundaries so that each context depends only on its document."""
    _, _, stops, anchors = contexts
    is_run_start = mark_run_starts(anchors)
    merged = contexts[:, is_run_start]
    merged[2] = stops[np.roll(is_run_start, -1)]
    return merged


def _sliding_byte_view(data: np.ndarray, kind: str) -> np.ndarray:
    """Return a strided view with one value of dtype ``kind`` starting at each byte offset."""
    return np.ndarray(
        max(0, len(data) - np.dtype(kind).itemsize + 1), kind, data, strides=(1,)
    )


def _rolling_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values with ``combine``, doubling the covered width on each pass."""
    covered_width = 1
    while covered_width < width:
        step = min(covered_width, width - covered_width)
        values = combine(values[:-step], values[step:])
        covered_width = covered_width + step
    return values


def _hash_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    mixed *= HASH_MULTIPLIER
    mixed += right
    mixed ^= mixed >> np.uint64(29)
    return mixed
