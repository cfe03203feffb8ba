"""K-means clustering of stocks by volatility and liquidity."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    lit,
    log1p,
    stddev_pop,
    stddev_samp,
    struct,
)

from wickworks.functions.prices import as_double, simple_return, turnover
from wickworks.operators.bars import with_prev_close
from wickworks.session import create_literal_df, materialize, run_concurrently

FEATURE_COLUMNS = ("volatility", "mean_range", "liquidity")


def compute_stock_features(daily_bars: DataFrame, min_days: int = 61) -> DataFrame:
    """Compute volatility, mean relative range and mean log turnover for symbols with at least ``min_days`` bars."""
    return (
        with_prev_close(daily_bars)
        .groupBy("symbol")
        .agg(
            count("*").alias("day_count"),
            stddev_samp(simple_return("close", "prev_close")).alias("volatility"),
            avg((as_double("high") - as_double("low")) / col("close")).alias(
                "mean_range"
            ),
            avg(log1p(turnover())).alias("liquidity"),
        )
        .filter(col("day_count") >= min_days)
        .drop("day_count")
    )


def cluster_stocks(
    features: DataFrame, n_clusters: int = 4, restarts: int = 3
) -> tuple[DataFrame, DataFrame]:
    """Return the features with each stock's ``cluster``, and the centroids in the original feature units.

    K-means runs on the standardized features with several seeds, and the model with the lowest cost is kept.
    """
    spark = features.sparkSession
    features = materialize(features)
    centroid_schema = ", ".join(
        ["cluster int", *[f"{name} double" for name in FEATURE_COLUMNS]]
    )
    moments = features.agg(
        *[array(avg(name), stddev_pop(name)) for name in FEATURE_COLUMNS]
    ).first()
    if moments[0][0] is None:
        return features.withColumn("cluster", lit(0)), create_literal_df(
            spark, [], centroid_schema
        )
    z_scores = [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(FEATURE_COLUMNS, moments)
    ]
    points = features.select(array_to_vector(array(*z_scores)).alias("features"))

    def fit(seed: int):
        return KMeans(k=n_clusters, seed=seed, initSteps=4, maxIter=100, tol=1e-3).fit(
            points
        )

    best_model = min(
        run_concurrently(spark, fit, range(restarts)),
        key=lambda model: model.summary.trainingCost,
    )
    centroids = sorted(
        {tuple(centroid.tolist()) for centroid in best_model.clusterCenters()}
    )
    unscaled_centroids = [
        (
            cluster_id,
            *[
                mean + z_score * stddev
                for z_score, (mean, stddev) in zip(centroid, moments)
            ],
        )
        for cluster_id, centroid in enumerate(centroids)
    ]
    return features.withColumn(
        "cluster", _nearest_centroid(z_scores, centroids)
    ), create_literal_df(spark, unscaled_centroids, centroid_schema)


def _nearest_centroid(
    z_scores: list[Column], centroids: list[tuple[float, ...]]
) -> Column:
    """Return the index of the nearest centroid. Centroids are ordered by ascending volatility."""
    distances = [
        sum((z_score - coord) ** 2 for z_score, coord in zip(z_scores, centroid))
        for centroid in centroids
    ]
    candidates = [
        struct(distance.alias("gap"), lit(index).alias("number"))
        for index, distance in enumerate(distances)
    ]
    return array_min(array(*candidates))["number"]
