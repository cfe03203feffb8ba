"""Next-day direction and range forecasts from linear models pooled over all symbols.

Examples are daily bars with enough history and a following bar. Models are trained on examples whose label
was known before a cutoff near the end of the history, and score those on or after the cutoff. Features have
no look-ahead, and are bounded so that a stock split or a bad price cannot dominate the fit.
"""

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    date_sub,
    exp,
    greatest,
    lag,
    lead,
    lit,
    log,
    sort_array,
    tanh,
    try_divide,
)

from wickworks.functions.prices import as_double, simple_return, true_range
from wickworks.functions.statistics import clamp, median_of_sorted
from wickworks.functions.windows import date_window, trailing_window
from wickworks.operators.bars import with_prev_close
from wickworks.operators.indicators import rsi, with_bollinger_bands
from wickworks.operators.signals import with_prior_day_count
from wickworks.session import create_literal_df, materialize_with_metric
from wickworks.sinks.parquet import Table

HISTORY_DAYS = 20
HOLDOUT = dt.timedelta(days=90)

# Added to the relative range to avoid log(0) on a flat day.
_RANGE_FLOOR = 0.002
# A wider range indicates a stock split or a bad price, and would inflate the rolling means for weeks.
_RANGE_CEILING = 0.2

# Prior scale of an indicator's effect relative to the daily return. Stocks are correlated, so in a
# small market an unregularized model overfits the indicators.
_INDICATOR_PRIOR = 0.02


@dataclass(frozen=True)
class LinearModel:
    """Coefficients by feature name, stored as a two-column table that any tool can read."""

    coefficients: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        estimator: Estimator,
        examples: DataFrame,
        features: Mapping[str, Column],
        label: Column,
    ):
        """Fit with Spark ML. With fewer than two distinct labels, return a model whose coefficients are all 0."""
        vectors = array_to_vector(array(*features.values()))
        training = examples.select(
            vectors.alias("features"), label.cast("double").alias("label")
        )
        if not training.agg(F.min("label") < F.max("label")).first()[0]:
            return cls({"intercept": 0.0} | dict.fromkeys(features, 0.0))
        model = estimator.fit(training)
        return cls(
            {"intercept": model.intercept}
            | dict(zip(features, model.coefficients.toArray(), strict=True))
        )

    def save(self, spark: SparkSession, path: str) -> None:
        table = _model_table(spark, path)
        table.replace(
            create_literal_df(spark, self.coefficients.items(), table.schema).coalesce(
                1
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str):
        return cls(dict(_model_table(spark, path).read().collect()))

    def score(self, features: Mapping[str, Column]) -> Column:
        terms = (
            self.coefficients[name] * feature for name, feature in features.items()
        )
        return sum(terms, lit(self.coefficients["intercept"]))


def _model_table(spark: SparkSession, path: str) -> Table:
    return Table(spark, path, "term string, coefficient double")


def _split_train_holdout(
    daily_bars: DataFrame, derived_cols: Mapping[str, Column]
) -> tuple[DataFrame, DataFrame]:
    """Add ``derived_cols`` to each bar and split the examples by date into training and holdout sets."""
    enriched, max_date = materialize_with_metric(
        with_prior_day_count(daily_bars)
        .withColumns({**derived_cols, "next_date": lead("date").over(date_window())})
        .select("symbol", "date", "next_date", "earlier_days", *derived_cols),
        F.max("date"),
    )
    cutoff = date_sub(lit(max_date).cast("date"), HOLDOUT.days)
    examples = enriched.filter(
        (col("earlier_days") >= HISTORY_DAYS) & col("next_date").isNotNull()
    )
    return examples.filter(col("next_date") < cutoff), examples.filter(
        col("date") >= cutoff
    )


def _ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def next_day_direction(daily_bars: DataFrame, model_path: str) -> DataFrame:
    """Predict the probability that the next close is higher, using logistic regression on returns and indicators."""
    close, high, low = map(as_double, ("close", "high", "low"))
    derived_cols = {
        "went_up": lead("close").over(date_window()) > col("close"),
        "day_return": simple_return("close", "prev_close"),
        "week_return": simple_return("prev_close", lag("close", 5).over(date_window())),
        "rsi": rsi(),
        "band_position": _ratio_or_zero(
            close - col("bollinger_middle"), col("bollinger_offset")
        ),
        "range_position": _ratio_or_zero(2 * close - high - low, high - low),
    }
    indicators = {
        "week_return": tanh(col("week_return") / 0.06),
        "rsi": col("rsi") / 50 - 1,
        "band_position": clamp(col("band_position"), -1.5, 1.5),
        "range_position": clamp(col("range_position"), -1.0, 1.0),
    }
    features = {
        "day_return": tanh(col("day_return") / 0.03),
        **{name: _INDICATOR_PRIOR * value for name, value in indicators.items()},
    }
    training, holdout = _split_train_holdout(
        with_bollinger_bands(with_prev_close(daily_bars)), derived_cols
    )
    # This L2 penalty approximates a standard normal prior on each coefficient, so it weakens with more data.
    estimator = GeneralizedLinearRegression(
        family="binomial", regParam=4 / max(training.count(), 1), tol=1e-3
    )
    LinearModel.fit(estimator, training, features, col("went_up")).save(
        daily_bars.sparkSession, model_path
    )
    log_odds = clamp(
        LinearModel.load(daily_bars.sparkSession, model_path).score(features),
        -10.0,
        10.0,
    )
    return holdout.select(
        "symbol", "date", "went_up", (1 / (1 + exp(-log_odds))).alias("up_probability")
    )


def range_forecast(daily_bars: DataFrame, model_path: str) -> DataFrame:
    """Forecast the next true range relative to the close: a rolling median corrected by a log-scale regression."""
    relative_range = col("relative_range")
    recent_ranges = sort_array(
        collect_list(relative_range).over(trailing_window(date_window(), HISTORY_DAYS))
    )
    spans = {f"mean_log_range_{span}": span for span in (1, 3, 8, HISTORY_DAYS, 60)}
    derived_cols = {
        "actual_range": lead(relative_range).over(date_window()),
        "baseline_range": median_of_sorted("recent_ranges", lit(HISTORY_DAYS)),
        **{
            name: avg("log_range").over(trailing_window(date_window(), span))
            for name, span in spans.items()
        },
    }
    ranges = (
        with_prev_close(daily_bars)
        .withColumn("relative_range", true_range() / coalesce("prev_close", "open"))
        .withColumn(
            "log_range", log(clamp(relative_range, 0.0, _RANGE_CEILING) + _RANGE_FLOOR)
        )
        .withColumn("recent_ranges", recent_ranges)
    )
    baseline = log(col("baseline_range") + _RANGE_FLOOR)
    features = {name: clamp(col(name) - baseline, -1.0, 1.0) for name in spans}
    residual = clamp(log(col("actual_range") + _RANGE_FLOOR) - baseline, -1.0, 1.0)
    training, holdout = _split_train_holdout(ranges, derived_cols)
    estimator = LinearRegression(regParam=1e-3, solver="normal")
    LinearModel.fit(estimator, training, features, residual).save(
        daily_bars.sparkSession, model_path
    )
    correction = LinearModel.load(daily_bars.sparkSession, model_path).score(features)
    forecast = greatest(exp(baseline + correction) - _RANGE_FLOOR, lit(0.0))
    return holdout.select(
        "symbol",
        "date",
        "actual_range",
        "baseline_range",
        forecast.alias("forecast_range"),
    )
