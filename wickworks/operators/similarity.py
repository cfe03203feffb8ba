"""Market-wide similarity search on stock returns using locality-sensitive hashing (LSH)."""

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrow_udf,
    col,
    posexplode,
    size,
    unix_date,
)

from wickworks.operators.bars import daily_returns
from wickworks.operators.correlations import DECIMALS, MIN_DATES
from wickworks.operators.joins import broadcast_if_small
from wickworks.operators.per_symbol import Arrays
from wickworks.operators.tiles import (
    BLOCK_SIZE,
    Tile,
    as_matrix,
    collect_series,
    map_tiles,
)
from wickworks.session import materialize

# Assumed similarity of two unrelated stocks due to market-wide moves. Affects cost, not recall.
_BACKGROUND_SIMILARITY = 0.3
_BAND_WIDTHS = range(5, 33)
# Larger than any rounding error in a similarity, so rounding cannot exclude a candidate pair.
_DISTANCE_TOLERANCE = 1e-6


def build_return_series(days: DataFrame) -> DataFrame:
    """Materialize each symbol's return series, excluding series that are too short or constant."""
    series = collect_series(
        daily_returns(days), ["symbol"], unix_date("date"), "daily_return"
    )
    has_variance = array_min("points.value") < array_max("points.value")
    return materialize(series.filter((size("points") >= MIN_DATES) & has_variance))


def to_unit_vectors(values: np.ndarray) -> np.ndarray:
    """Mean-center each row, replace NaN with 0 and L2-normalize."""
    centered = np.nan_to_num(values - np.nanmean(values, axis=1, keepdims=True))
    return centered / np.linalg.norm(centered, axis=1, keepdims=True)


@dataclass(frozen=True)
class Hashing:
    """Random-hyperplane LSH parameters (Charikar, 2002). Symbols collide if all ``bits`` of any band match."""

    bits: int
    bands: int

    @classmethod
    def for_recall(cls, bits: int, threshold: float, miss_rate: float) -> "Hashing":
        """Choose the fewest bands that keep the false negative rate at ``threshold`` within ``miss_rate``."""
        collision_prob = _collision_probability(threshold) ** bits
        return cls(
            bits,
            (
                1
                if collision_prob == 1
                else math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))
            ),
        )

    def copies(self, symbols: int, block_size: int) -> float:
        """Estimate how many copies of each symbol's quantized vector are shuffled."""
        bucket_size = (
            symbols * _collision_probability(_BACKGROUND_SIMILARITY) ** self.bits
        )
        return self.bands * max(1.0, bucket_size / block_size)


def _collision_probability(similarity: float) -> float:
    return 1 - math.acos(similarity) / math.pi


def find_similar_pairs(
    days: DataFrame,
    threshold: float = 0.85,
    miss_rate: float = 0.002,
    block_size: int = BLOCK_SIZE,
    hashing: Hashing | None = None,
) -> DataFrame:
    """Return pairs whose centered returns have a cosine similarity of at least ``threshold``, with its exact value.

    Only symbols that share an LSH bucket are compared. The probability of missing a pair is at most
    ``miss_rate``, regardless of the number of symbols. Unless ``hashing`` is given, the band width is chosen
    to meet that bound with the smallest shuffle.

    Only a quantized vector (one byte per return) is replicated to all of a symbol's buckets. The full series is sent
    only to buckets with a new candidate match. This prefilter accounts for quantization error, so it loses no pairs.
    """

    def find_matches(tile: Tile) -> Iterator[Arrays]:
        vectors = to_unit_vectors(tile.values)
        similarity = np.minimum(vectors[tile.left] @ vectors[tile.right].T, 1.0)
        is_match = np.round(similarity, DECIMALS) >= threshold
        rows, columns = np.nonzero(np.triu(is_match, 1) if tile.diagonal else is_match)
        pair_indices = np.sort([tile.left[rows], tile.right[columns]], axis=0)
        yield {
            "symbol_a": tile.symbols[pair_indices[0]],
            "symbol_b": tile.symbols[pair_indices[1]],
            "similarity": similarity[rows, columns],
        }

    series = build_return_series(days)
    if hashing is None:
        symbol_count = series.count()
        configs = [
            Hashing.for_recall(bits, threshold, miss_rate) for bits in _BAND_WIDTHS
        ]
        hashing = min(
            configs, key=lambda config: config.copies(symbol_count, block_size)
        )
    output_schema = "symbol_a string, symbol_b string, similarity double"
    bucket_keys = ["band", "bucket"]
    buckets_df = _assign_lsh_buckets(series, hashing)
    prefilter = partial(_find_candidate_symbols, threshold=threshold)
    candidates_df = map_tiles(
        buckets_df,
        bucket_keys,
        prefilter,
        "symbol string",
        block_size,
        _dequantize_vectors,
        ["error", "earlier"],
    )
    candidate_series_df = series.join(
        broadcast_if_small(candidates_df.distinct()), "symbol"
    )
    matches_df = map_tiles(
        candidate_series_df, bucket_keys, find_matches, output_schema, block_size
    )
    return matches_df.groupBy("symbol_a", "symbol_b").agg(
        F.max("similarity").alias("similarity")
    )


def _assign_lsh_buckets(series: DataFrame, hashing: Hashing) -> DataFrame:
    """Return the ``bucket``, ``earlier`` buckets, quantized ``points`` and their ``error`` per symbol and ``band``."""

    @arrow_udf("struct<signature: array<bigint>, points: binary, error: double>")
    def hash_and_quantize(points: pa.Array) -> pa.Array:
        steps, values = as_matrix(points)
        vectors = to_unit_vectors(values)
        # Seed by date so every task generates the same hyperplanes without a broadcast.
        hyperplanes = np.stack(
            [
                np.random.default_rng(int(step) % 2**32).standard_normal(
                    hashing.bands * hashing.bits
                )
                for step in steps
            ]
        )
        sign_bits = (vectors @ hyperplanes > 0).reshape(
            len(values), hashing.bands, hashing.bits
        )
        signature = pa.array(
            list(sign_bits @ (1 << np.arange(hashing.bits))), pa.list_(pa.int64())
        )
        return pa.StructArray.from_arrays(
            [signature, *_quantize_vectors(steps, vectors)],
            ["signature", "points", "error"],
        )

    signatures_df = materialize(
        series.select("symbol", hash_and_quantize("points").alias("outline")).select(
            "symbol", "outline.*"
        )
    )
    buckets_df = signatures_df.select(
        "*", posexplode("signature").alias("band", "bucket")
    )
    return buckets_df.withColumn("earlier", F.slice("signature", 1, col("band"))).drop(
        "signature"
    )


def _quantize_vectors(
    steps: np.ndarray, vectors: np.ndarray
) -> tuple[pa.Array, pa.Array]:
    """Return unit vectors quantized to int8 and compressed, with the L2 error of each after renormalization."""
    encoded_vectors, errors = [], []
    for vector in vectors:
        quantized = np.rint(127 * vector / np.abs(vector).max())
        nonzero = np.flatnonzero(quantized)
        step_deltas = np.diff(steps[nonzero], prepend=0).astype("<i4")
        encoded_vectors.append(
            zlib.compress(
                step_deltas.tobytes() + quantized[nonzero].astype(np.int8).tobytes()
            )
        )
        errors.append(np.linalg.norm(vector - quantized / np.linalg.norm(quantized)))
    return pa.array(encoded_vectors, pa.binary()), pa.array(errors, pa.float64())


def _dequantize_vectors(
    outlines: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Decode quantized vectors into sorted distinct steps and a matrix of unit vectors with one column per step."""
    buffers = [zlib.decompress(encoded) for encoded in outlines.to_pylist()]
    steps_per_row = [
        np.frombuffer(data, "<i4", len(data) // 5).cumsum(dtype=np.int32)
        for data in buffers
    ]
    steps = np.sort(pc.unique(pa.array(np.concatenate(steps_per_row))).to_numpy())
    matrix = np.zeros((len(buffers), len(steps)))
    for row, row_steps, data in zip(matrix, steps_per_row, buffers, strict=True):
        row[steps.searchsorted(row_steps)] = np.frombuffer(
            data, np.int8, offset=row_steps.nbytes
        )
    return steps, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _find_candidate_symbols(tile: Tile, threshold: float) -> Iterator[Arrays]:
    """Yield the symbols of pairs that may reach ``threshold`` and did not collide in an earlier band.

    The tile holds quantized vectors. By the triangle inequality, the distance between two of them is at most
    the distance between the original vectors plus both quantization errors.
    """
    errors = tile.details["error"].to_numpy()
    max_distance = (
        math.sqrt(2 * (1 - threshold + _DISTANCE_TOLERANCE))
        + errors[tile.left, None]
        + errors[tile.right]
    )
    is_candidate = (
        tile.values[tile.left] @ tile.values[tile.right].T >= 1 - max_distance**2 / 2
    )
    rows, columns = np.nonzero(
        np.triu(is_candidate, 1) if tile.diagonal else is_candidate
    )
    pair_indices = np.stack([tile.left[rows], tile.right[columns]])
    for buckets in (
        pc.list_flatten(tile.details["earlier"]).to_numpy().reshape(len(errors), -1).T
    ):
        pair_indices = pair_indices[
            :, buckets[pair_indices[0]] != buckets[pair_indices[1]]
        ]
    yield {"symbol": tile.symbols[np.unique(pair_indices)]}
