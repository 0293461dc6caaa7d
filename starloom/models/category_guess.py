"""Predict each product's category from its size, weight, price and seller using naive Bayes.

Predictions are leave-one-out: each product's contribution is subtracted from its category's totals
first, so its own label doesn't leak into its prediction. The totals are integers, which makes the
subtraction exact and reruns deterministic. Missing features are ignored.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.measures import zero_if_null
from starloom.models.linear import DECIMALS
from starloom.operators.joins import lookup
from starloom.session import materialize, materialize_with_metrics
from starloom.sources.raw import open_raw

LABEL = "product_category_name"
SIZES = (
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)
NUMERIC_FEATURES = (*SIZES, "price")

# Fixed-point scale: numeric features are stored as natural logarithms in units of 1 / STEPS.
STEPS = 100

# Each category's prior is centred on the global mean, with this fraction of the global variance.
# The strengths of the mean and variance priors are pseudo-counts of products.
PRIOR_VARIANCE_SHARE = 0.2
PRIOR_MEAN_PRODUCTS = 0.25
PRIOR_VARIANCE_PRODUCTS = 4

# A heavy-tailed Student's t likelihood keeps one mistyped value from dominating the prediction.
DEGREES_OF_FREEDOM = 7

# Pseudo-count that smooths each seller's category distribution toward the global distribution.
SELLER_PRIOR_PRODUCTS = 2


def build_product_features(products: DataFrame, items: DataFrame) -> DataFrame:
    """Return each product's label, `NUMERIC_FEATURES` and most frequent seller."""

    def log_scale(col_name: str) -> Column:
        return F.floor(F.log(col_name) * STEPS)

    offers = items.groupBy("product_id", "seller_id").agg(
        F.count("seller_id").alias("rows"),
        F.floor(F.avg(log_scale("price"))).alias("price"),
    )
    top_offers = offers.groupBy("product_id").agg(
        F.max(F.struct("rows", "seller_id", "price")).alias("offer")
    )
    return products.join(top_offers, "product_id", "left").select(
        "product_id",
        LABEL,
        "offer.seller_id",
        *(log_scale(name).alias(name) for name in SIZES),
        "offer.price",
    )


def predict_categories(features: DataFrame) -> DataFrame:
    """Return the most likely label and its probability for each `build_product_features` row."""
    sums = {
        name: zero_if_null(F.sum(stat))
        for name, stat in _sufficient_statistics().items()
    }
    products, global_stats = materialize_with_metrics(
        features, "products", labelled=F.count(LABEL), **sums
    )
    labelled = products.filter(F.isnotnull(LABEL))
    totals = labelled.groupBy(LABEL).agg(
        *(value.alias(name) for name, value in sums.items())
    )
    totals = materialize(totals, "category_totals")

    # The collected model and each seller's category map are bounded by the number of classes.
    profile = _predictive_distribution(global_stats)
    model = totals.select(F.sort_array(F.collect_list(profile))).scalar()
    other_classes = F.filter(
        "model", lambda entry: ~entry["label"].eqNullSafe(F.col(LABEL))
    )
    candidates = F.when(
        F.col("products") > 0, F.array_append(other_classes, profile)
    ).otherwise(other_classes)
    leave_one_out = {
        name: F.col(name) - stat for name, stat in _sufficient_statistics().items()
    }
    training_count = global_stats["labelled"] - F.isnotnull(LABEL).cast("bigint")
    scored = (
        lookup(
            lookup(products, _seller_category_counts(labelled), "seller_id"),
            totals,
            LABEL,
        )
        .withColumns({**leave_one_out, "peers": training_count, "model": model})
        .withColumn("scores", F.transform(candidates, _score_category))
        .withColumn("best", F.array_max("scores"))
    )
    total_score = F.aggregate("scores.chance", F.lit(0.0), lambda acc, x: acc + x)
    return scored.select(
        "product_id",
        LABEL,
        F.col("best.label").alias("guessed_category"),
        F.round(F.try_divide("best.chance", total_score), DECIMALS).alias("confidence"),
    )


def _seller_category_counts(labelled: DataFrame) -> DataFrame:
    """Return one row per seller with `range`, a map from category to product count."""
    counts = (
        labelled.filter(F.isnotnull("seller_id")).groupBy("seller_id", LABEL).count()
    )
    entries = F.collect_list(F.struct(LABEL, "count"))
    return counts.groupBy("seller_id").agg(F.map_from_entries(entries).alias("range"))


def _sufficient_statistics() -> dict[str, Column]:
    """Return one product's contribution to its category's sufficient statistics."""
    stats = {"products": F.lit(1)}
    for name in NUMERIC_FEATURES:
        stats[f"{name}_count"] = F.isnotnull(name).cast("int")
        stats[f"{name}_sum"] = zero_if_null(name)
        stats[f"{name}_squares"] = zero_if_null(F.col(name) * F.col(name))
    return stats


def _predictive_distribution(global_stats: dict[str, int]) -> Column:
    """Compute each feature's posterior predictive mean and width from a category's totals."""
    fields = [F.col(LABEL).alias("label"), F.col("products")]
    for name in NUMERIC_FEATURES:
        global_count = max(global_stats[f"{name}_count"], 1)
        global_mean = global_stats[f"{name}_sum"] / global_count
        global_variance = max(
            global_stats[f"{name}_squares"] / global_count - global_mean**2, 1.0
        )
        count = F.col(f"{name}_count")
        weight = count + PRIOR_MEAN_PRODUCTS
        mean = (F.col(f"{name}_sum") + PRIOR_MEAN_PRODUCTS * global_mean) / weight
        scatter = (
            F.col(f"{name}_squares")
            + PRIOR_MEAN_PRODUCTS * global_mean**2
            - weight * mean * mean
        )
        prior_scatter = PRIOR_VARIANCE_PRODUCTS * PRIOR_VARIANCE_SHARE * global_variance
        scale_sq = (
            (scatter + prior_scatter)
            / (count + PRIOR_VARIANCE_PRODUCTS)
            * (1 + 1 / weight)
        )
        fields += [
            mean.alias(f"{name}_mean"),
            F.sqrt(DEGREES_OF_FREEDOM * scale_sq).alias(f"{name}_width"),
        ]
    return F.struct(*fields)


def _score_category(profile: Column) -> Column:
    """Return a struct of a category's unnormalised posterior (`chance`), then its `label`."""
    label = profile["label"]
    seller_product_count = zero_if_null(
        F.col("range")[label] - label.eqNullSafe(F.col(LABEL)).cast("int")
    )
    score = seller_product_count + SELLER_PRIOR_PRODUCTS * profile["products"] / F.col(
        "peers"
    )
    for name in NUMERIC_FEATURES:
        width = profile[f"{name}_width"]
        residual = (F.col(name) - profile[f"{name}_mean"]) / width
        score /= F.coalesce(
            width * (1 + residual**2) ** ((DEGREES_OF_FREEDOM + 1) / 2), F.lit(1.0)
        )
    return F.struct(score.alias("chance"), label.alias("label"))


def missing_category_guess(spark: SparkSession, source: str) -> DataFrame:
    """Predict a category for every product, to fill missing labels and check existing ones."""
    raw = open_raw(spark, source)
    return predict_categories(build_product_features(raw.products, raw.items))
