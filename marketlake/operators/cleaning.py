"""Processed zone: the nine cleaners.

Each cleaner takes landed source rows (source columns plus
``ingestion_timestamp``, as :func:`marketlake.operators.raw.unpack_payload`
or :func:`marketlake.operators.raw.land` give them), keeps the rows that
pass its rules, and types and tidies the columns.  Nothing is deduplicated.
The rules are declared once so that the quarantine of rejected rows uses
exactly the same tests, in the same order.

Each ``*_SQL`` constant states the same result in SQL over the source
tables, for tests against an independent engine.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.functions.columns import digits, money, state_code, strict_cast, trim_spaces, wall_clock, whole_int
from marketlake.settings import COORD


def _not_null(name: str) -> Callable[[], Column]:
    return lambda: F.col(name).isNotNull()


def _positive(name: str) -> Callable[[], Column]:
    return lambda: F.coalesce(F.col(name) > 0, F.lit(False))


def _score(name: str) -> Callable[[], Column]:
    return lambda: F.coalesce(F.col(name).between(1, 5), F.lit(False))


# Per source table: (column named as the reason, test a kept row passes), in evaluation order.
KEEP_RULES: dict[str, list[tuple[str, Callable[[], Column]]]] = {
    "customers": [("customer_id", _not_null("customer_id"))],
    "geolocation": [("geolocation_zip_code_prefix", _not_null("geolocation_zip_code_prefix"))],
    "order_items": [("order_id", _not_null("order_id"))],
    "order_payments": [("order_id", _not_null("order_id")), ("payment_value", _positive("payment_value"))],
    "order_reviews": [("review_id", _not_null("review_id")), ("review_score", _score("review_score"))],
    "orders": [("order_id", _not_null("order_id")), ("customer_id", _not_null("customer_id"))],
    "products": [("product_id", _not_null("product_id"))],
    "sellers": [("seller_id", _not_null("seller_id"))],
    "product_category_translation": [("product_category_name", _not_null("product_category_name"))],
}


def keep_predicate(table: str) -> Column:
    """True for rows the table's cleaner keeps."""
    rules = [rule() for _, rule in KEEP_RULES[table]]
    out = rules[0]
    for rule in rules[1:]:
        out = out & rule
    return out


def reject_reason(table: str) -> Column:
    """The column of the first rule a row fails, or NULL for a kept row."""
    expr = None
    for column, rule in reversed(KEEP_RULES[table]):
        expr = F.when(~rule(), F.lit(column)).otherwise(expr if expr is not None else F.lit(None).cast("string"))
    return expr


def _typed(landed: DataFrame, name: str) -> T.DataType:
    return landed.schema[name].dataType


def clean_customers(landed: DataFrame) -> DataFrame:
    """Customers with an id; city trimmed, state trimmed and upper-cased, zip prefix as digits."""
    return landed.where(keep_predicate("customers")).select(
        "customer_id",
        "customer_unique_id",
        trim_spaces("customer_city").alias("customer_city"),
        state_code("customer_state").alias("customer_state"),
        digits("customer_zip_code_prefix", _typed(landed, "customer_zip_code_prefix")).alias("zip_code_prefix"),
        "ingestion_timestamp",
    )


def clean_geolocation(landed: DataFrame) -> DataFrame:
    """Points with a zip prefix; exact decimal coordinates, trimmed city, normalized state."""
    return landed.where(keep_predicate("geolocation")).select(
        digits("geolocation_zip_code_prefix", _typed(landed, "geolocation_zip_code_prefix")).alias("zip_code_prefix"),
        strict_cast("geolocation_lat", COORD, "latitude").alias("latitude"),
        strict_cast("geolocation_lng", COORD, "longitude").alias("longitude"),
        trim_spaces("geolocation_city").alias("city"),
        state_code("geolocation_state").alias("state"),
        "ingestion_timestamp",
    )


def clean_order_items(landed: DataFrame) -> DataFrame:
    """Items of a known order id, typed; NULL product, seller, time or amounts keep the row."""
    return landed.where(keep_predicate("order_items")).select(
        "order_id",
        strict_cast("order_item_id", "int", "order_item_id").alias("order_item_id"),
        "product_id",
        "seller_id",
        wall_clock("shipping_limit_date", "shipping_limit_date").alias("shipping_limit_date"),
        money("price", "price").alias("price"),
        money("freight_value", "freight_value").alias("freight_value"),
        "ingestion_timestamp",
    )


def clean_order_payments(landed: DataFrame) -> DataFrame:
    """Positive payments of a known order id; payment type kept exactly as stored."""
    return landed.where(keep_predicate("order_payments")).select(
        "order_id",
        strict_cast("payment_sequential", "int", "payment_sequential").alias("payment_sequential"),
        "payment_type",
        strict_cast("payment_installments", "int", "payment_installments").alias("payment_installments"),
        money("payment_value", "payment_value").alias("payment_value"),
        "ingestion_timestamp",
    )


def clean_order_reviews(landed: DataFrame) -> DataFrame:
    """Reviews with an id and a score from 1 to 5; texts trimmed of spaces only."""
    return landed.where(keep_predicate("order_reviews")).select(
        "review_id",
        "order_id",
        strict_cast("review_score", "smallint", "review_score").alias("review_score"),
        trim_spaces("review_comment_title").alias("review_comment_title"),
        trim_spaces("review_comment_message").alias("review_comment_message"),
        wall_clock("review_creation_date", "review_creation_date").alias("review_creation_date"),
        wall_clock("review_answer_timestamp", "review_answer_timestamp").alias("review_answer_timestamp"),
        "ingestion_timestamp",
    )


ORDER_TIMES = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)


def clean_orders(landed: DataFrame) -> DataFrame:
    """Orders with an order id and a customer id; five wall-clock times; status as stored."""
    return landed.where(keep_predicate("orders")).select(
        "order_id",
        "customer_id",
        "order_status",
        *[wall_clock(c, c).alias(c) for c in ORDER_TIMES],
        "ingestion_timestamp",
    )


def clean_products(landed: DataFrame) -> DataFrame:
    """Products with an id; misspelled length fields renamed; counts as int, measures as decimals."""
    return landed.where(keep_predicate("products")).select(
        "product_id",
        trim_spaces("product_category_name").alias("product_category_name"),
        whole_int("product_name_lenght", "product_name_length").alias("product_name_length"),
        whole_int("product_description_lenght", "product_description_length").alias("product_description_length"),
        whole_int("product_photos_qty", "product_photos_qty").alias("product_photos_qty"),
        money("product_weight_g", "product_weight_g").alias("product_weight_g"),
        money("product_length_cm", "product_length_cm").alias("product_length_cm"),
        money("product_height_cm", "product_height_cm").alias("product_height_cm"),
        money("product_width_cm", "product_width_cm").alias("product_width_cm"),
        "ingestion_timestamp",
    )


def clean_sellers(landed: DataFrame) -> DataFrame:
    """Sellers with an id; zip prefix as digits, city trimmed, state normalized."""
    return landed.where(keep_predicate("sellers")).select(
        "seller_id",
        digits("seller_zip_code_prefix", _typed(landed, "seller_zip_code_prefix")).alias("zip_code_prefix"),
        trim_spaces("seller_city").alias("seller_city"),
        state_code("seller_state").alias("seller_state"),
        "ingestion_timestamp",
    )


def clean_category_translation(landed: DataFrame) -> DataFrame:
    """Category translations with a source name; both names trimmed of spaces."""
    return landed.where(keep_predicate("product_category_translation")).select(
        trim_spaces("product_category_name").alias("product_category_name"),
        trim_spaces("product_category_name_english").alias("product_category_name_english"),
        "ingestion_timestamp",
    )


CLEANERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "customers": clean_customers,
    "geolocation": clean_geolocation,
    "order_items": clean_order_items,
    "order_payments": clean_order_payments,
    "order_reviews": clean_order_reviews,
    "orders": clean_orders,
    "products": clean_products,
    "sellers": clean_sellers,
    "product_category_translation": clean_category_translation,
}


def clean_all(landed: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Run every cleaner over its landed table."""
    return {name: CLEANERS[name](df) for name, df in landed.items()}


# SQL over the source tables (shop_orders, customers, ...) stating each cleaner's result.
# The load time is the default one.
LOADED_AT_SQL = "TIMESTAMP '2025-01-01 00:00:00'"

CLEAN_CUSTOMERS_SQL = f"""
SELECT customer_id, customer_unique_id,
       trim(customer_city, ' ') AS customer_city,
       upper(trim(customer_state, ' ')) AS customer_state,
       CAST(customer_zip_code_prefix AS VARCHAR) AS zip_code_prefix,
       {LOADED_AT_SQL} AS ingestion_timestamp
FROM customers WHERE customer_id IS NOT NULL
"""

CLEAN_GEOLOCATION_SQL = f"""
SELECT CAST(geolocation_zip_code_prefix AS VARCHAR) AS zip_code_prefix,
       CAST(CAST(geolocation_lat AS VARCHAR) AS DECIMAL(24,20)) AS latitude,
       CAST(CAST(geolocation_lng AS VARCHAR) AS DECIMAL(24,20)) AS longitude,
       trim(geolocation_city, ' ') AS city,
       upper(trim(geolocation_state, ' ')) AS state,
       {LOADED_AT_SQL} AS ingestion_timestamp
FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL
"""

CLEAN_ORDER_ITEMS_SQL = f"""
SELECT order_id, CAST(order_item_id AS INTEGER) AS order_item_id, product_id, seller_id,
       CAST(shipping_limit_date AS TIMESTAMP) AS shipping_limit_date,
       CAST(price AS DECIMAL(18,2)) AS price,
       CAST(freight_value AS DECIMAL(18,2)) AS freight_value,
       {LOADED_AT_SQL} AS ingestion_timestamp
FROM order_items WHERE order_id IS NOT NULL
"""

CLEAN_ORDER_PAYMENTS_SQL = f"""
SELECT order_id, CAST(payment_sequential AS INTEGER) AS payment_sequential, payment_type,
       CAST(payment_installments AS INTEGER) AS payment_installments,
       CAST(payment_value AS DECIMAL(18,2)) AS payment_value,
       {LOADED_AT_SQL} AS ingestion_timestamp
FROM order_payments WHERE order_id IS NOT NULL AND payment_value > 0
"""

CLEAN_ORDER_REVIEWS_SQL = f"""
SELECT review_id, order_id, CAST(review_score AS SMALLINT) AS review_score,
       trim(review_comment_title, ' ') AS review_comment_title,
       trim(review_comment_message, ' ') AS review_comment_message,
       CAST(review_creation_date AS TIMESTAMP) AS review_creation_date,
       CAST(review_answer_timestamp AS TIMESTAMP) AS review_answer_timestamp,
       {LOADED_AT_SQL} AS ingestion_timestamp
FROM order_reviews WHERE review_id IS NOT NULL AND review_score BETWEEN 1 AND 5
"""

CLEAN_ORDERS_SQL = f"""
SELECT order_id, customer_id, order_status,
       CAST(order_purchase_timestamp AS TIMESTAMP) AS order_purchase_timestamp,
       CAST(order_approved_at AS TIMESTAMP) AS order_approved_at,
       CAST(order_delivered_carrier_date AS TIMESTAMP) AS order_delivered_carrier_date,
       CAST(order_delivered_customer_date AS TIMESTAMP) AS order_delivered_customer_date,
       CAST(order_estimated_delivery_date AS TIMESTAMP) AS order_estimated_delivery_date,
       {LOADED_AT_SQL} AS ingestion_timestamp
FROM shop_orders WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
"""

CLEAN_PRODUCTS_SQL = f"""
SELECT product_id, trim(product_category_name, ' ') AS product_category_name,
       CAST(product_name_lenght AS INTEGER) AS product_name_length,
       CAST(product_description_lenght AS INTEGER) AS product_description_length,
       CAST(product_photos_qty AS INTEGER) AS product_photos_qty,
       CAST(product_weight_g AS DECIMAL(18,2)) AS product_weight_g,
       CAST(product_length_cm AS DECIMAL(18,2)) AS product_length_cm,
       CAST(product_height_cm AS DECIMAL(18,2)) AS product_height_cm,
       CAST(product_width_cm AS DECIMAL(18,2)) AS product_width_cm,
       {LOADED_AT_SQL} AS ingestion_timestamp
FROM products WHERE product_id IS NOT NULL
"""

CLEAN_SELLERS_SQL = f"""
SELECT seller_id, CAST(seller_zip_code_prefix AS VARCHAR) AS zip_code_prefix,
       trim(seller_city, ' ') AS seller_city, upper(trim(seller_state, ' ')) AS seller_state,
       {LOADED_AT_SQL} AS ingestion_timestamp
FROM sellers WHERE seller_id IS NOT NULL
"""

CLEAN_CATEGORY_TRANSLATION_SQL = f"""
SELECT trim(product_category_name, ' ') AS product_category_name,
       trim(product_category_name_english, ' ') AS product_category_name_english,
       {LOADED_AT_SQL} AS ingestion_timestamp
FROM category_translation WHERE product_category_name IS NOT NULL
"""

# Cleaned tables as named SQL fragments, for composing larger statements.
CLEAN_SQL: dict[str, str] = {
    "c_customers": CLEAN_CUSTOMERS_SQL,
    "c_geolocation": CLEAN_GEOLOCATION_SQL,
    "c_order_items": CLEAN_ORDER_ITEMS_SQL,
    "c_order_payments": CLEAN_ORDER_PAYMENTS_SQL,
    "c_order_reviews": CLEAN_ORDER_REVIEWS_SQL,
    "c_orders": CLEAN_ORDERS_SQL,
    "c_products": CLEAN_PRODUCTS_SQL,
    "c_sellers": CLEAN_SELLERS_SQL,
    "c_translation": CLEAN_CATEGORY_TRANSLATION_SQL,
}


def with_sql(ctes: dict[str, str], body: str) -> str:
    """A statement with named common table expressions."""
    parts = ",\n".join(f"{name} AS ({sql.strip()})" for name, sql in ctes.items())
    return f"WITH {parts}\n{body.strip()}"
