"""Rank orders by multivariate anomaly score, relative to a baseline of typical orders.

The score uses the Mahalanobis distance, which accounts for correlations between features: a
payment, freight charge or delivery time can be common on its own yet anomalous for its order.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import MICROS_PER_HOUR, micros_between
from starloom.functions.measures import item_value
from starloom.functions.orders import ESTIMATE, PURCHASE, STAGES
from starloom.operators.joins import salted_lookup
from starloom.operators.ordered import add_running_totals
from starloom.session import materialize
from starloom.sources.raw import RawTables, open_raw

# Orders scoring above this threshold in the initial fit are excluded from the refit, so that
# extreme outliers don't inflate the baseline variance.
ORDINARY_SCORE = 4.0

# Standard deviation floor for each feature and each principal component of the standardised data.
MIN_STANDARD_DEVIATION = 0.07

SCORE_DECIMALS = 3


@dataclass(frozen=True)
class BaselineStats:
    """Means, standard deviations and correlation matrix of a set of features."""

    figures: list[str]
    means: np.ndarray
    deviations: np.ndarray
    correlations: np.ndarray


def build_order_features(raw: RawTables) -> DataFrame:
    """Build per-order features, asinh-scaled to allow negatives. Missing values stay null."""
    price = F.asinh("price")
    avg_prices = raw.items.groupBy("product_id").agg(F.avg(price).alias("usual_price"))
    products = avg_prices.join(raw.products, "product_id", "left")
    markup = price - F.col("usual_price")
    max_markup = F.max(markup)
    min_markup = F.min(markup)
    item_features = (
        salted_lookup(raw.items, products, "product_id")
        .groupBy("order_id")
        .agg(
            F.asinh(F.count("*")).alias("items"),
            F.asinh(F.sum(item_value())).alias("value"),
            F.when(max_markup >= -min_markup, max_markup)
            .otherwise(min_markup)
            .alias("price"),
            F.asinh(F.sum("freight_value")).alias("freight"),
            F.asinh(F.sum("product_weight_g")).alias("weight"),
        )
    )
    payment_features = raw.payments.groupBy("order_id").agg(
        F.asinh(F.sum("payment_value")).alias("paid"),
        F.asinh(F.count("*")).alias("payments"),
        F.asinh(F.max("payment_installments")).alias("installments"),
    )
    periods = {**STAGES, "promised": (PURCHASE, ESTIMATE)}
    duration_cols = (
        F.asinh(micros_between(*period) / (24 * MICROS_PER_HOUR)).alias(f"{name}_time")
        for name, period in periods.items()
    )
    durations = raw.orders.select("order_id", *duration_cols)
    return durations.join(item_features, "order_id", "left").join(
        payment_features, "order_id", "left"
    )


def fit_baseline(orders: DataFrame, feature_cols: list[str]) -> BaselineStats:
    """Compute baseline statistics for `feature_cols` in one pass, using pairwise-complete rows."""
    counts, sums, cross_products = _pairwise_moments(orders.select(*feature_cols))
    means = sums / np.maximum(counts, 1)
    covariances = cross_products / np.maximum(counts, 1) - means * means.T
    stddevs = np.sqrt(np.maximum(covariances.diagonal(), MIN_STANDARD_DEVIATION**2))
    eigvals, eigvecs = np.linalg.eigh(covariances / np.outer(stddevs, stddevs))
    correlations = (
        eigvecs * np.maximum(eigvals, MIN_STANDARD_DEVIATION**2)
    ) @ eigvecs.T
    return BaselineStats(feature_cols, means.diagonal(), stddevs, correlations)


def _pairwise_moments(features: DataFrame) -> np.ndarray:
    """Return count, sum(x) and sum(x * y) for each column pair (x, y), over rows that have both."""
    shape = (3, len(features.columns), len(features.columns))

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterable[pa.RecordBatch]:
        totals = np.zeros(shape)
        for batch in batches:
            values = batch.to_tensor(null_to_nan=True).to_numpy()
            observed = 1.0 - np.isnan(values)
            filled = np.nan_to_num(values)
            totals += [observed.T @ observed, filled.T @ observed, filled.T @ filled]
        yield pa.record_batch({"cell": np.arange(totals.size), "total": totals.ravel()})

    cells = (
        features.mapInArrow(aggregate_partition, "cell long, total double")
        .groupBy("cell")
        .sum("total")
    )
    moments = np.zeros(shape)
    for cell, total in cells.collect():
        moments.flat[cell] = total
    return moments


def _score_anomaly(baseline: BaselineStats) -> Column:
    """Return a struct of the order's `score`, most anomalous feature (`figure`) and `surprise`.

    The score is a z-score, comparable across orders with different missing features. `surprise` is
    that feature's signed, standardised residual, conditional on the other features.
    """
    means = baseline.means
    stddevs = baseline.deviations
    correlations = baseline.correlations
    names = np.array(baseline.figures, dtype=object)

    @F.arrow_udf("score double, figure string, surprise double")
    def score_batch(*columns: pa.Array) -> pa.Array:
        values = np.column_stack(
            [column.to_numpy(zero_copy_only=False) for column in columns]
        )
        z_scores = (values - means) / stddevs
        observed = ~np.isnan(values)
        squared_distances = np.zeros(len(values))
        residuals = np.zeros(values.shape)
        patterns = observed @ (1 << np.arange(len(columns)))
        for pattern in np.unique(patterns[patterns > 0]):
            rows = np.flatnonzero(patterns == pattern)
            observed_cols = np.flatnonzero(observed[rows[0]])
            precision = np.linalg.inv(
                correlations[np.ix_(observed_cols, observed_cols)]
            )
            cells = np.ix_(rows, observed_cols)
            weighted_z = z_scores[cells] @ precision
            squared_distances[rows] = (weighted_z * z_scores[cells]).sum(axis=1)
            residuals[cells] = weighted_z / np.sqrt(precision.diagonal())
        # The Wilson-Hilferty transform makes a chi-squared statistic approximately normal.
        variance = 2 / (9 * np.maximum(observed.sum(axis=1), 1))
        score = (np.cbrt(squared_distances * variance * 4.5) - 1 + variance) / np.sqrt(
            variance
        )
        top_feature = np.where(observed, np.abs(residuals), -1).argmax(axis=1)
        residual = residuals[np.arange(len(values)), top_feature]
        fields = [
            pa.array(field, mask=patterns == 0)
            for field in (score, names[top_feature], residual)
        ]
        return pa.StructArray.from_arrays(fields, ["score", "figure", "surprise"])

    return score_batch(*baseline.figures)


def rank_anomalies(features: DataFrame) -> DataFrame:
    """Rank `build_order_features` rows by descending score, each with its most anomalous feature."""
    orders = materialize(features, "order_figures")
    feature_cols = orders.drop("order_id").columns
    initial_fit = fit_baseline(orders, feature_cols)
    baseline = fit_baseline(
        orders.filter(_score_anomaly(initial_fit)["score"] <= ORDINARY_SCORE),
        feature_cols,
    )
    scored = orders.select(
        "order_id", _score_anomaly(baseline).alias("verdict")
    ).select(
        "order_id",
        F.round("verdict.score", SCORE_DECIMALS).alias("score"),
        F.col("verdict.figure").alias("oddest_figure"),
        F.round("verdict.surprise", SCORE_DECIMALS).alias("surprise"),
    )
    ranked = add_running_totals(
        materialize(scored, "judged_orders"), [], [F.desc("score"), "order_id"]
    )
    return ranked.select("position", *scored.columns)


def unusual_orders(spark: SparkSession, source: str) -> DataFrame:
    """Rank all orders by a joint anomaly score over prices, freight, payments and timings."""
    return rank_anomalies(build_order_features(open_raw(spark, source)))
