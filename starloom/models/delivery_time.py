"""Predict delivery time and late-delivery risk from features available at purchase time."""

from dataclasses import dataclass
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import hours_between, utc_date
from starloom.functions.geo import great_circle_km
from starloom.functions.orders import (
    DELIVERY,
    PURCHASE,
    is_canceled_or_unavailable,
    is_delivered,
    is_valid_order,
    timing_columns,
)
from starloom.geography.centres import with_centre, zip_centres
from starloom.models.linear import (
    DECIMALS,
    build_sql_transformer,
    fit_linear,
    log_scale,
    tags,
)
from starloom.models.registry import load_model, save_model
from starloom.operators.joins import find_hot_keys, lookup, salted_lookup
from starloom.session import materialize
from starloom.sources.raw import RawTables, open_raw
from starloom.sources.warehouse import Warehouse

# Models train on data available before this date and score orders placed on or after it.
CUTOFF = date(2018, 5, 1)

LATE_DELIVERY_MODEL = "late_delivery_model"

# Smooth each seller's handoff time toward the global mean with a prior worth this many orders.
SELLER_PRIOR_ORDERS = 3

NUMERIC_FEATURES = (
    "seller_pace",
    "lead_pace",
    "distance",
    "lead_distance",
    "root_distance",
    "promise",
    "deadline",
    "weight",
    "freight",
)


def order_sellers(raw: RawTables) -> DataFrame:
    """Return one row per order and seller, with the seller's lowest item ID as `first_line`."""
    grouped_items = raw.items.filter(F.isnotnull("seller_id")).groupBy(
        "order_id", "seller_id"
    )
    return grouped_items.agg(F.min("order_item_id").alias("first_line"))


def _lead_seller_value(value: Column | str) -> Column:
    return F.min_by(value, F.struct("first_line", "seller_id"))


def build_shipment_features(orders: DataFrame, raw: RawTables) -> DataFrame:
    """Build purchase-time features and an `outcome` struct for each order with a purchase date.

    An order is complete only when its last parcel arrives, so the features cover the farthest
    seller and latest shipping deadline as well as the lead seller (the seller of the first item).
    """
    item_features = (
        salted_lookup(raw.items, raw.products, "product_id")
        .groupBy("order_id")
        .agg(
            F.max("shipping_limit_date").alias("shipping_limit_date"),
            log_scale(F.sum("product_weight_g")).alias("weight"),
            log_scale(F.avg("freight_value")).alias("freight"),
        )
    )
    payments = raw.payments.groupBy("order_id").agg(
        F.min(F.struct("payment_sequential", "payment_type"))["payment_type"].alias(
            "payment_type"
        )
    )
    centres = materialize(zip_centres(raw.geolocation), "centres")
    orders = orders.filter(F.isnotnull(PURCHASE))
    orders = lookup(
        orders, with_centre(raw.customers, centres, "customer"), "customer_id"
    )
    sellers = with_centre(raw.sellers, centres, "seller")
    hot_keys = find_hot_keys(raw.items, "seller_id")
    seller_orders = salted_lookup(
        order_sellers(raw), sellers, "seller_id", hot=hot_keys
    )
    distance_km = great_circle_km(
        "seller_lat", "seller_lng", "customer_lat", "customer_lng"
    )
    route_features = (
        lookup(seller_orders, orders, "order_id", how="inner")
        .groupBy("order_id")
        .agg(
            (F.max(distance_km) / 1000).alias("distance"),
            (_lead_seller_value(distance_km) / 1000).alias("lead_distance"),
            _lead_seller_value("seller_state").alias("seller_state"),
            F.every(F.col("customer_state") == F.col("seller_state")).alias("in_state"),
        )
    )
    for feature_df in (item_features, payments, route_features):
        orders = orders.join(feature_df, "order_id", "left")

    timing = timing_columns()
    outcome = F.struct(
        utc_date(DELIVERY).alias("arrival"),
        timing["days_to_deliver_actual"].alias("days"),
        (timing["delay_days"] > 0).cast("bigint").alias("was_late"),
        F.log(timing["carrier_handoff_stage_hours"]).alias("handoff"),
    )
    return orders.select(
        "order_id",
        timing["purchase_date"].alias("purchase_date"),
        "distance",
        "lead_distance",
        F.sqrt("lead_distance").alias("root_distance"),
        log_scale(timing["days_promised"]).alias("promise"),
        log_scale(hours_between(PURCHASE, "shipping_limit_date")).alias("deadline"),
        "weight",
        "freight",
        tags(
            destination="customer_state",
            origin="seller_state",
            in_state="in_state",
            payment="payment_type",
            weekday=F.dayofweek(timing["purchase_date"]),
        ).alias("tags"),
        F.when(is_delivered(), outcome).alias("outcome"),
    )


@dataclass(frozen=True)
class DeliveryModel:
    """A fitted pipeline and its seller statistics, which may be too large to embed in it."""

    pipeline: PipelineModel
    seller_records: DataFrame

    def predict(self, shipments: DataFrame, raw: RawTables) -> DataFrame:
        """Add prediction columns to the output of `build_shipment_features`."""
        null_handoff = F.lit(None).cast("double")
        return self.pipeline.transform(
            _with_seller_pace(shipments, raw, self.seller_records, null_handoff)
        )


def fit_delivery_model(
    delivered: DataFrame, raw: RawTables, with_lateness: bool = False
) -> DeliveryModel:
    """Fit a model of `predicted_days`, and optionally `late_probability`, on delivered shipments.

    Delivery days are fitted on a log scale, so the prediction is a median that is robust to rare
    long delays. Few orders are late, so the lateness classifier uses a single feature: the margin
    between promised and predicted days.
    """
    seller_stats = materialize(_seller_handoff_stats(delivered, raw), "seller_records")
    features_df = _with_seller_pace(
        delivered, raw, seller_stats, F.col("outcome.handoff")
    )
    train_df = materialize(
        features_df.select(*NUMERIC_FEATURES, "tags", "outcome"), "delivery_examples"
    )
    days_model = fit_linear(
        train_df,
        log_scale("outcome.days"),
        NUMERIC_FEATURES,
        "tags",
        "gaussian",
        "log_days",
    )
    stages = [
        *days_model.stages,
        build_sql_transformer(
            predicted_days="greatest(expm1(log_days), 0)", room="promise - log_days"
        ),
    ]
    if with_lateness:
        predictions = PipelineModel(stages).transform(train_df)
        label = F.col("outcome.was_late")
        stages += fit_linear(
            predictions, label, ["room"], None, "binomial", "late_probability"
        ).stages
    return DeliveryModel(PipelineModel(stages), seller_stats)


def _seller_handoff_stats(delivered: DataFrame, raw: RawTables) -> DataFrame:
    """Count each seller's carrier `handoffs` and sum their `excess` over the global mean log time."""
    handoffs = delivered.select("order_id", "outcome.handoff").dropna()
    seller_handoffs = lookup(order_sellers(raw), handoffs, "order_id", how="inner")
    seller_stats = seller_handoffs.groupBy("seller_id").agg(
        F.count("*").alias("handoffs"), F.sum("handoff").alias("total")
    )
    global_mean = seller_handoffs.select(F.avg("handoff")).scalar()
    excess = F.col("total") - F.col("handoffs") * F.col("usual")
    return (
        seller_stats.withColumn("usual", global_mean)
        .withColumn("excess", excess)
        .drop("total")
    )


def _with_seller_pace(
    shipments: DataFrame, raw: RawTables, seller_stats: DataFrame, order_handoff: Column
) -> DataFrame:
    """Add `seller_pace` for the order's slowest seller and `lead_pace` for its lead seller.

    A non-null `order_handoff` is excluded from the stats (leave-one-out) to avoid target leakage.
    """
    order_excess = F.col("own") - F.col("usual")
    other_handoff_count = F.col("handoffs") - order_excess.isNotNull().cast("int")
    pace = (F.col("excess") - F.coalesce(order_excess, F.lit(0))) / (
        other_handoff_count + SELLER_PRIOR_ORDERS
    )
    orders = shipments.select("order_id", order_handoff.alias("own"))
    seller_orders = lookup(order_sellers(raw), orders, "order_id", how="inner")
    orders_with_stats = salted_lookup(
        seller_orders,
        seller_stats,
        "seller_id",
        hot=find_hot_keys(raw.items, "seller_id"),
    )
    pace_features = orders_with_stats.groupBy("order_id").agg(
        F.max(pace).alias("seller_pace"), _lead_seller_value(pace).alias("lead_pace")
    )
    return shipments.join(pace_features, "order_id", "left")


def split_shipments_by_cutoff(
    raw: RawTables, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Return the shipments delivered before `cutoff` and those purchased on or after it."""
    shipments = materialize(build_shipment_features(raw.orders, raw), "shipments")
    is_before_cutoff = F.col("purchase_date") < cutoff
    delivered = shipments.filter(is_before_cutoff & (F.col("outcome.arrival") < cutoff))
    return delivered, shipments.filter(~is_before_cutoff)


def load_late_delivery_model(warehouse: Warehouse) -> DeliveryModel:
    """Load the latest model saved by `late_delivery_risk`."""
    pipeline, tables = load_model(warehouse, LATE_DELIVERY_MODEL)
    return DeliveryModel(pipeline, **tables)


def delivery_days_estimate(
    spark: SparkSession, source: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Train on deliveries before `cutoff` and predict delivery days for orders on or after it."""
    raw = open_raw(spark, source)
    train_df, scoring_df = split_shipments_by_cutoff(raw, cutoff)
    predictions = fit_delivery_model(train_df, raw).predict(scoring_df, raw)
    return predictions.select(
        "order_id",
        F.round("predicted_days", DECIMALS).alias("predicted_days"),
        F.col("outcome.days").alias("actual_days"),
    )


def late_delivery_risk(
    spark: SparkSession, source: str, target: str | None = None, cutoff: date = CUTOFF
) -> DataFrame:
    """Train and save the late-delivery model, then score orders placed on or after `cutoff`."""
    raw = open_raw(spark, source)
    train_df, scoring_df = split_shipments_by_cutoff(raw, cutoff)
    labelled_df = train_df.filter(F.isnotnull("outcome.was_late"))
    model = fit_delivery_model(labelled_df, raw, with_lateness=True)
    warehouse = Warehouse(spark, target)
    save_model(
        warehouse,
        LATE_DELIVERY_MODEL,
        model.pipeline,
        seller_records=model.seller_records,
    )
    return model.predict(scoring_df, raw).select(
        "order_id",
        F.round("late_probability", DECIMALS).alias("late_probability"),
        "outcome.was_late",
    )


def open_order_risk(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Score open orders with the saved late-delivery model.

    The model is trained first only if it doesn't exist in the target warehouse.
    """
    raw = open_raw(spark, source)
    warehouse = Warehouse(spark, target)
    if not warehouse.table(LATE_DELIVERY_MODEL).exists():
        late_delivery_risk(spark, source, warehouse.path)
    open_orders = raw.orders.filter(
        is_valid_order() & F.isnull(DELIVERY) & ~is_canceled_or_unavailable()
    )
    predictions = load_late_delivery_model(warehouse).predict(
        build_shipment_features(open_orders, raw), raw
    )
    prediction_cols = ("predicted_days", "late_probability")
    return predictions.select(
        "order_id",
        "purchase_date",
        *(F.round(name, DECIMALS).alias(name) for name in prediction_cols)
    )
