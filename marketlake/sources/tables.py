"""The nine shop source tables and the history tables, read from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Source schemas as a CSV load leaves them: ids and times are text, counts bigint, measures double.
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "customers": T.StructType([
        T.StructField("customer_id", T.StringType()),
        T.StructField("customer_unique_id", T.StringType()),
        T.StructField("customer_zip_code_prefix", T.LongType()),
        T.StructField("customer_city", T.StringType()),
        T.StructField("customer_state", T.StringType()),
    ]),
    "geolocation": T.StructType([
        T.StructField("geolocation_zip_code_prefix", T.LongType()),
        T.StructField("geolocation_lat", T.DoubleType()),
        T.StructField("geolocation_lng", T.DoubleType()),
        T.StructField("geolocation_city", T.StringType()),
        T.StructField("geolocation_state", T.StringType()),
    ]),
    "order_items": T.StructType([
        T.StructField("order_id", T.StringType()),
        T.StructField("order_item_id", T.LongType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("seller_id", T.StringType()),
        T.StructField("shipping_limit_date", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("freight_value", T.DoubleType()),
    ]),
    "order_payments": T.StructType([
        T.StructField("order_id", T.StringType()),
        T.StructField("payment_sequential", T.LongType()),
        T.StructField("payment_type", T.StringType()),
        T.StructField("payment_installments", T.LongType()),
        T.StructField("payment_value", T.DoubleType()),
    ]),
    "order_reviews": T.StructType([
        T.StructField("review_id", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("review_score", T.LongType()),
        T.StructField("review_comment_title", T.StringType()),
        T.StructField("review_comment_message", T.StringType()),
        T.StructField("review_creation_date", T.StringType()),
        T.StructField("review_answer_timestamp", T.StringType()),
    ]),
    "orders": T.StructType([
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("order_status", T.StringType()),
        T.StructField("order_purchase_timestamp", T.StringType()),
        T.StructField("order_approved_at", T.StringType()),
        T.StructField("order_delivered_carrier_date", T.StringType()),
        T.StructField("order_delivered_customer_date", T.StringType()),
        T.StructField("order_estimated_delivery_date", T.StringType()),
    ]),
    "products": T.StructType([
        T.StructField("product_id", T.StringType()),
        T.StructField("product_category_name", T.StringType()),
        T.StructField("product_name_lenght", T.DoubleType()),
        T.StructField("product_description_lenght", T.DoubleType()),
        T.StructField("product_photos_qty", T.DoubleType()),
        T.StructField("product_weight_g", T.DoubleType()),
        T.StructField("product_length_cm", T.DoubleType()),
        T.StructField("product_height_cm", T.DoubleType()),
        T.StructField("product_width_cm", T.DoubleType()),
    ]),
    "sellers": T.StructType([
        T.StructField("seller_id", T.StringType()),
        T.StructField("seller_zip_code_prefix", T.LongType()),
        T.StructField("seller_city", T.StringType()),
        T.StructField("seller_state", T.StringType()),
    ]),
    "product_category_translation": T.StructType([
        T.StructField("product_category_name", T.StringType()),
        T.StructField("product_category_name_english", T.StringType()),
    ]),
}

# Source name in the warehouse -> file name in a data folder.
SOURCE_FILES: dict[str, str] = {
    "customers": "customers",
    "geolocation": "geolocation",
    "order_items": "order_items",
    "order_payments": "order_payments",
    "order_reviews": "order_reviews",
    "orders": "shop_orders",
    "products": "products",
    "sellers": "sellers",
    "product_category_translation": "category_translation",
}

# Tables outside the nine-source load: the order change log and the type 2 customer history.
HISTORY_FILES = ("order_status_log", "customer_versions", "customer_moves")


def read_table(spark: SparkSession, folder: str, file_name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{file_name}.parquet")


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One source table by its warehouse name (``orders`` reads ``shop_orders``), columns in source order.

    The known schema is given to the reader, so only the needed columns are
    read and no file footers are sampled to infer it.
    """
    schema = SOURCE_SCHEMAS[name]
    path = f"{folder.rstrip('/')}/{SOURCE_FILES[name]}.parquet"
    return spark.read.schema(schema).parquet(path)


def read_sources(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """All nine source tables of a data folder, by warehouse name."""
    return {name: read_source(spark, folder, name) for name in SOURCE_SCHEMAS}


# Columns of every given table, by file name, in stored order.
HISTORY_COLUMNS: dict[str, tuple[str, ...]] = {
    "order_status_log": ("order_id", "customer_id", "order_status", "order_date", "updated_at"),
    "customer_versions": (
        "customer_id",
        "full_name",
        "address",
        "city",
        "state",
        "valid_from",
        "valid_to",
        "is_current",
    ),
    "customer_moves": ("customer_id", "full_name", "address", "city", "state", "changed_at"),
}

GIVEN_COLUMNS: dict[str, tuple[str, ...]] = {
    **{SOURCE_FILES[name]: tuple(f.name for f in schema.fields) for name, schema in SOURCE_SCHEMAS.items()},
    **HISTORY_COLUMNS,
}
