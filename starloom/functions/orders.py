"""Order-level business rules, as column expressions over the raw orders table."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.dates import days_between, hours_between, utc_date

PURCHASE = "order_purchase_timestamp"
APPROVAL = "order_approved_at"
CARRIER = "order_delivered_carrier_date"
DELIVERY = "order_delivered_customer_date"
ESTIMATE = "order_estimated_delivery_date"

DELIVERED = "delivered"
CANCELED = "canceled"
UNAVAILABLE = "unavailable"

# Delivery stages in order, with their start and end timestamp columns.
STAGES = {
    "approve": (PURCHASE, APPROVAL),
    "carrier_handoff": (APPROVAL, CARRIER),
    "shipping": (CARRIER, DELIVERY),
}
STAGE_COLUMNS = {stage: f"{stage}_stage_hours" for stage in STAGES}

# Delay bucket labels and their inclusive upper bounds in days. Labels sort by severity.
DELAY_BUCKETS = {
    "1_early_7plus_days": -7,
    "2_early_1to6_days": -1,
    "3_on_time": 0,
    "4_slightly_late_1to3_days": 3,
    "5_late_4to14_days": 14,
}
LAST_DELAY_BUCKET = "6_very_late_15plus_days"
NOT_DELIVERED_BUCKET = "not_delivered"


def has_status(*statuses: str) -> Column:
    """Check whether the status exactly matches one of `statuses`. A null status returns false."""
    status = F.col("order_status")
    return status.isNotNull() & status.isin(*statuses)


def is_canceled_or_unavailable() -> Column:
    """Check whether the order's status means it will never be fulfilled."""
    return has_status(CANCELED, UNAVAILABLE)


def is_valid_order() -> Column:
    """Check whether the order belongs in the order fact table. Never null.

    An order without a delivery timestamp must have a non-null status other than delivered.
    Otherwise the record is inconsistent and would distort on-time rates.
    """
    status = F.col("order_status")
    return F.isnotnull(DELIVERY) | (status.isNotNull() & (status != DELIVERED))


def is_delivered() -> Column:
    """Check whether the order has both a delivered status and a delivery timestamp. Never null."""
    return has_status(DELIVERED) & F.isnotnull(DELIVERY)


def stage_hours(stage: str) -> Column:
    """Return a stage's duration in whole hours.

    The result is null if the timestamps are missing, out of order or less than an hour apart.
    """
    hours = hours_between(*STAGES[stage])
    return F.when(hours > 0, hours)


def delay_bucket(delay_days: Column) -> Column:
    """Map a delivery delay to its bucket label.

    A delivery timestamp is accepted unless the status contradicts it, so orders with a null status
    are bucketed too. A null delay caused by a missing estimate falls into the last bucket.
    """
    label = F.when(
        F.isnull(DELIVERY) | (F.col("order_status") != DELIVERED), NOT_DELIVERED_BUCKET
    )
    for name, max_delay in DELAY_BUCKETS.items():
        label = label.when(delay_days <= max_delay, name)
    return label.otherwise(LAST_DELAY_BUCKET)


def timing_columns() -> dict[str, Column]:
    """Return the order fact table's date, duration and delay expressions, keyed by column name."""
    purchase_date = utc_date(PURCHASE)
    delivery_date = utc_date(DELIVERY)
    estimated_date = utc_date(ESTIMATE)
    delivered = is_delivered()
    delay_days = days_between(estimated_date, delivery_date)
    return {
        ESTIMATE: estimated_date,
        "purchase_date": purchase_date,
        "days_to_deliver_actual": F.when(
            delivered, days_between(purchase_date, delivery_date)
        ),
        "days_promised": days_between(purchase_date, estimated_date),
        "delay_days": F.when(delivered, delay_days),
        "is_late": F.when(delivered & (delay_days > 0), 1).otherwise(0).cast("bigint"),
        "delay_bucket": delay_bucket(delay_days),
        **{column: stage_hours(stage) for stage, column in STAGE_COLUMNS.items()},
        "total_delivery_hours": hours_between(PURCHASE, DELIVERY),
    }
