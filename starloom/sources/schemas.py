"""Schemas and keys of the tables exported by the marketplace."""

from dataclasses import dataclass

RAW_PREFIX = "raw_"

# Ingestion metadata column recording when and where a row landed. Later rows have higher values.
ARRIVAL = "_arrival"


@dataclass(frozen=True)
class TableSpec:
    """Specification of an exported table.

    `columns` maps names to SQL types. `grain` is the expected unique key. Landed records that
    are missing the `required` column are unusable and are rejected.
    """

    name: str
    columns: dict[str, str]
    grain: tuple[str, ...]
    required: str | None = None

    @property
    def stem(self) -> str:
        """The name of the table's CSV files, without '.csv'."""
        return self.name.removeprefix(RAW_PREFIX)

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )


ORDERS = TableSpec(
    "raw_orders",
    {
        "order_id": "string",
        "customer_id": "string",
        "order_status": "string",
        "order_purchase_timestamp": "timestamp",
        "order_approved_at": "timestamp",
        "order_delivered_carrier_date": "timestamp",
        "order_delivered_customer_date": "timestamp",
        "order_estimated_delivery_date": "timestamp",
    },
    grain=("order_id",),
    required="order_id",
)

# Zip prefixes are strings in every table to preserve leading zeros.
CUSTOMERS = TableSpec(
    "raw_customers",
    {
        "customer_id": "string",
        "customer_unique_id": "string",
        "customer_zip_code_prefix": "string",
        "customer_city": "string",
        "customer_state": "string",
    },
    grain=("customer_id",),
    required="customer_id",
)

ITEMS = TableSpec(
    "raw_order_items",
    {
        "order_id": "string",
        "order_item_id": "bigint",
        "product_id": "string",
        "seller_id": "string",
        "shipping_limit_date": "timestamp",
        "price": "double",
        "freight_value": "double",
    },
    grain=("order_id", "order_item_id"),
    required="order_id",
)

PAYMENTS = TableSpec(
    "raw_order_payments",
    {
        "order_id": "string",
        "payment_sequential": "bigint",
        "payment_type": "string",
        "payment_installments": "bigint",
        "payment_value": "double",
    },
    grain=("order_id", "payment_sequential"),
    required="order_id",
)

REVIEWS = TableSpec(
    "raw_order_reviews",
    {
        "review_id": "string",
        "order_id": "string",
        "review_score": "bigint",
        "review_comment_title": "string",
        "review_comment_message": "string",
        "review_creation_date": "timestamp",
        "review_answer_timestamp": "timestamp",
    },
    grain=("review_id",),
    required="order_id",
)

PRODUCTS = TableSpec(
    "raw_products",
    {
        "product_id": "string",
        "product_category_name": "string",
        "product_weight_g": "double",
        "product_length_cm": "double",
        "product_height_cm": "double",
        "product_width_cm": "double",
    },
    grain=("product_id",),
    required="product_id",
)

TRANSLATIONS = TableSpec(
    "raw_category_translation",
    {"product_category_name": "string", "product_category_name_english": "string"},
    grain=("product_category_name",),
    required="product_category_name",
)

SELLERS = TableSpec(
    "raw_sellers",
    {
        "seller_id": "string",
        "seller_zip_code_prefix": "string",
        "seller_city": "string",
        "seller_state": "string",
    },
    grain=("seller_id",),
    required="seller_id",
)

GEOLOCATION = TableSpec(
    "raw_geolocation",
    {
        "geolocation_zip_code_prefix": "string",
        "geolocation_lat": "double",
        "geolocation_lng": "double",
        "geolocation_city": "string",
        "geolocation_state": "string",
    },
    grain=("geolocation_zip_code_prefix",),
)

RAW_TABLE_SPECS = (
    ORDERS,
    CUSTOMERS,
    ITEMS,
    PAYMENTS,
    REVIEWS,
    PRODUCTS,
    TRANSLATIONS,
    SELLERS,
    GEOLOCATION,
)

# CDC feed: each row holds the full order after a change, or only its ID for a delete.
UPDATES = TableSpec(
    "order_updates",
    {
        "update_id": "bigint",
        "changed_at": "timestamp",
        "received_at": "timestamp",
        "is_deleted": "boolean",
        **ORDERS.columns,
    },
    grain=("update_id",),
)

# An archive of landed files, one row per file.
LANDING_FILES = TableSpec(
    "landing_files",
    {
        "file_id": "bigint",
        "folder": "string",
        "file_name": "string",
        "landed_at": "timestamp",
        "body": "string",
    },
    grain=("file_id",),
)
