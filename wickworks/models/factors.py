"""A statistical risk model based on principal component analysis (PCA) of daily stock returns."""

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    date_from_unix_date,
    explode,
    posexplode_outer,
)

from wickworks.operators.similarity import build_return_series, to_unit_vectors
from wickworks.operators.tiles import as_matrix
from wickworks.session import create_literal_df

log = logging.getLogger(__name__)

# Extra vectors iterated beyond those requested, so that factors with close eigenvalues separate in a few passes.
OVERSAMPLING_DIMENSIONS = 29
TOLERANCE = 1e-4
MAX_PASSES = 100


def compute_return_factors(
    daily_bars: DataFrame, count: int = 3
) -> tuple[DataFrame, DataFrame]:
    """Return the top ``count`` factors by date with their explained variance ratios, and each symbol's loadings.

    Each symbol's returns are centred and scaled to unit norm. The factors are found by block power iteration,
    so the driver only collects a matrix with one row per date and a few dozen columns.
    """
    series = build_return_series(daily_bars)
    dates = (
        series.select(explode("points.step").alias("step"))
        .agg(collect_set("step"))
        .first()[0]
    )
    dates = np.array(sorted(dates), dtype=np.int32)
    eigenvalues, eigenvectors = _compute_top_eigenpairs(series, dates, count)
    variance_ratios = np.maximum(eigenvalues, 0) / max(series.count(), 1)
    # An eigenvector's sign is arbitrary; fix it so that results are reproducible.
    eigenvectors = eigenvectors * np.where((eigenvectors**3).sum(axis=0) < 0, -1, 1)

    @arrow_udf("array<double>")
    def project(points: pa.Array) -> pa.Array:
        date_idx, vectors = _align_to_dates(points, dates)
        return pa.array(list(vectors @ eigenvectors[date_idx]), pa.list_(pa.float64()))

    factor_rows = [
        (int(dates[row]), factor + 1, value, variance_ratios[factor])
        for (row, factor), value in np.ndenumerate(eigenvectors)
    ]
    schema = "date int, factor int, factor_value double, explained_share double"
    factors = create_literal_df(daily_bars.sparkSession, factor_rows, schema)
    loadings = series.select(
        "symbol", posexplode_outer(project("points")).alias("factor", "loading")
    )
    return factors.withColumn("date", date_from_unix_date("date")), loadings.withColumn(
        "factor", col("factor") + 1
    )


def _compute_top_eigenpairs(
    series: DataFrame, dates: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the top eigenpairs. Each pass adds one block to the basis, then applies a Rayleigh-Ritz step."""
    block_size = min(count + OVERSAMPLING_DIMENSIONS, len(dates))
    basis = products = np.empty((len(dates), 0))
    residuals = np.random.default_rng(0).standard_normal((len(dates), block_size))
    for _ in range(MAX_PASSES):
        block = np.linalg.qr(np.hstack([basis, residuals])).Q[:, basis.shape[1] :]
        basis = np.hstack([basis, block])
        products = np.hstack(
            [products, _multiply_by_moment_matrix(series, dates, block)]
        )
        eigenvalues, rotation = np.linalg.eigh(basis.T @ products)
        eigenvalues = eigenvalues[::-1][: 3 * block_size]
        rotation = rotation[:, ::-1][:, : 3 * block_size]
        basis = basis @ rotation
        products = products @ rotation
        residuals = (products - basis * eigenvalues)[:, :block_size]
        errors = np.linalg.norm(residuals[:, :count], axis=0)
        if (errors <= TOLERANCE * eigenvalues[:count] + 1e-12 * eigenvalues[:1]).all():
            break
    else:
        log.warning("the factors have not settled after %d passes", MAX_PASSES)
    return eigenvalues[:count], basis[:, :count]


def _align_to_dates(
    points: pa.Array, dates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of a batch's dates within ``dates``, and its symbols' unit vectors over those dates."""
    steps, values = as_matrix(points)
    return np.searchsorted(dates, steps), to_unit_vectors(values)


def _multiply_by_moment_matrix(
    series: DataFrame, dates: np.ndarray, block: np.ndarray
) -> np.ndarray:
    """Multiply the sum of all symbols' outer products by ``block``, without materializing that matrix."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros_like(block)
        for batch in batches:
            date_idx, vectors = _align_to_dates(batch["points"], dates)
            total[date_idx] += vectors.T @ (vectors @ block[date_idx])
        yield pa.record_batch(
            {
                "row": np.arange(len(dates)),
                "sums": pa.array(list(total), pa.list_(pa.float64())),
            }
        )

    product_rows = (
        series.select("points")
        .mapInArrow(sum_partition, "row bigint, sums array<double>")
        .groupBy("row")
        .agg(
            vector_to_array(Summarizer.sum(array_to_vector(col("sums")))).alias("sums")
        )
        .toArrow()
        .sort_by("row")
    )
    return (
        product_rows["sums"].combine_chunks().flatten().to_numpy().reshape(block.shape)
    )
