"""Data-quality views of the sources and the processed zone.

Profiles, repeats, rejected rows, dangling references and key conflicts.
Each is one aggregation pass per table; tables are combined with
``unionByName``, never by joining single-row results.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.columns import json_pack
from marketlake.operators.cleaning import keep_predicate, reject_reason


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Rows and NULL count per column of one table, in one pass."""
    cols = df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(cols)]
    )
    pairs = ", ".join(f"'{c}', n{i}" for i, c in enumerate(cols))
    return counts.selectExpr(f"stack({len(cols)}, {pairs}) AS (column_name, null_count)", "_rows").select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.col("_rows").cast("long").alias("row_count"),
        F.col("null_count").cast("long").alias("null_count"),
    )


def source_null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``null_profile`` of every given table."""
    return _union([null_profile(df, name) for name, df in tables.items()])


def duplicate_summary(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, distinct rows, repeats and the first column's distinct values and NULLs.

    Rows are first grouped on all columns (NULLs compare equal), which
    combines identical rows on the map side before any shuffle.
    """
    first = df.columns[0]
    grouped = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))
    return grouped.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct(F.col(f"`{first}`")).alias("first_column_distinct"),
        F.coalesce(F.sum(F.when(F.col(f"`{first}`").isNull(), F.col("_n"))), F.lit(0)).alias("first_column_nulls"),
    ).select(
        F.lit(table_name).alias("table_name"),
        F.col("row_count").cast("long"),
        F.col("distinct_rows").cast("long"),
        (F.col("row_count") - F.col("distinct_rows")).cast("long").alias("repeated_rows"),
        F.col("first_column_distinct").cast("long"),
        F.col("first_column_nulls").cast("long"),
    )


def source_duplicate_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``duplicate_summary`` of every given table."""
    return _union([duplicate_summary(df, name) for name, df in tables.items()])


def rejected_rows(source: DataFrame, cleaner_table: str, source_table: str) -> DataFrame:
    """Rows the cleaner drops, with the source table, the reason and the whole row as JSON."""
    return source.where(~keep_predicate(cleaner_table)).select(
        F.lit(source_table).alias("source_table"),
        reject_reason(cleaner_table).alias("reason"),
        json_pack(*[f"`{c}`" for c in source.columns]).alias("row_json"),
    )


def rejected_counts(quarantine: DataFrame) -> DataFrame:
    """Rejected rows per source table and reason."""
    return quarantine.groupBy("source_table", "reason").agg(F.count(F.lit(1)).alias("rejected_rows"))


# Child -> parent references of the processed zone: (relation, child, child key, parent, parent key).
REFERENCES = (
    ("items_order", "order_items", "order_id", "orders", "order_id"),
    ("items_product", "order_items", "product_id", "products", "product_id"),
    ("items_seller", "order_items", "seller_id", "sellers", "seller_id"),
    ("payments_order", "order_payments", "order_id", "orders", "order_id"),
    ("reviews_order", "order_reviews", "order_id", "orders", "order_id"),
    ("orders_customer", "orders", "customer_id", "customers", "customer_id"),
    ("products_category", "products", "product_category_name", "product_category_translation", "product_category_name"),
)


def orphan_references(processed: Mapping[str, DataFrame]) -> DataFrame:
    """Per relation: child rows (and distinct keys) whose non-NULL key has no parent row."""
    parts = []
    for relation, child, child_key, parent, parent_key in REFERENCES:
        parents = processed[parent].select(F.col(parent_key).alias("_ml_parent")).distinct()
        orphans = (
            processed[child]
            .where(F.col(child_key).isNotNull())
            .join(parents, F.col(child_key) == F.col("_ml_parent"), "left_anti")
        )
        parts.append(
            orphans.agg(
                F.count(F.lit(1)).alias("orphan_rows"), F.count_distinct(child_key).alias("orphan_keys")
            ).select(F.lit(relation).alias("relation"), "orphan_rows", "orphan_keys")
        )
    return _union(parts)


def review_id_reuse(reviews: DataFrame) -> DataFrame:
    """Review ids attached to more than one distinct order."""
    return (
        reviews.groupBy("review_id")
        .agg(
            F.count_distinct("order_id").alias("order_count"),
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("review_score").alias("score_count"),
        )
        .where(F.col("order_count") > 1)
    )


CUSTOMER_ATTRS = ("customer_unique_id", "customer_city", "customer_state", "zip_code_prefix")


def customer_id_conflicts(customers: DataFrame) -> DataFrame:
    """Customer ids carrying more than one attribute set (NULLs compare equal)."""
    versions = (
        customers.select("customer_id", *CUSTOMER_ATTRS)
        .distinct()
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("version_count"))
        .where(F.col("version_count") > 1)
    )
    rows = customers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("row_count"))
    return versions.join(rows, "customer_id", "inner")


def payment_item_reconciliation(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order: item and payment rows, items' price plus freight, payments, and their difference."""
    item_sums = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_rows"),
        F.sum(F.col("price") + F.col("freight_value")).cast("decimal(28,2)").alias("items_total"),
    )
    pay_sums = payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payment_rows"), F.sum("payment_value").alias("payments_total")
    )
    ids = orders.select("order_id").distinct()
    joined = ids.join(item_sums, "order_id", "left").join(pay_sums, "order_id", "left")
    return joined.select(
        "order_id",
        F.coalesce("item_rows", F.lit(0)).cast("long").alias("item_rows"),
        F.coalesce("payment_rows", F.lit(0)).cast("long").alias("payment_rows"),
        "items_total",
        "payments_total",
        (F.col("payments_total") - F.col("items_total")).alias("difference"),
    )


def zip_centroids(geolocation: DataFrame) -> DataFrame:
    """Per zip prefix: points, distinct points, centroid and distinct city spellings."""
    return geolocation.groupBy("zip_code_prefix").agg(
        F.count(F.lit(1)).alias("point_rows"),
        F.count_distinct("latitude", "longitude").alias("distinct_points"),
        F.avg("latitude").alias("avg_lat"),
        F.avg("longitude").alias("avg_lng"),
        F.count_distinct("city").alias("city_spellings"),
    )


def untranslated_categories(products: DataFrame, translation: DataFrame, items: DataFrame) -> DataFrame:
    """Categories without an English name, with their products and item rows."""
    names = translation.select("product_category_name").distinct()
    untranslated = products.where(F.col("product_category_name").isNotNull()).join(
        names, "product_category_name", "left_anti"
    )
    product_counts = untranslated.groupBy("product_category_name").agg(
        F.count_distinct("product_id").alias("product_count")
    )
    item_counts = (
        items.select("product_id")
        .join(untranslated.select("product_id", "product_category_name"), "product_id", "inner")
        .groupBy("product_category_name")
        .agg(F.count(F.lit(1)).alias("item_rows"))
    )
    return product_counts.join(item_counts, "product_category_name", "left").select(
        "product_category_name", "product_count", F.coalesce("item_rows", F.lit(0)).cast("long").alias("item_rows")
    )


# SQL over the given tables stating the same results.
def _profile_sql() -> str:
    from marketlake.sources.tables import GIVEN_COLUMNS

    parts = []
    for table, cols in GIVEN_COLUMNS.items():
        for c in cols:
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS row_count, "
                f"CAST(count(*) FILTER (WHERE \"{c}\" IS NULL) AS BIGINT) AS null_count FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


def _duplicates_sql() -> str:
    from marketlake.sources.tables import GIVEN_COLUMNS

    parts = []
    for table, cols in GIVEN_COLUMNS.items():
        first = cols[0]
        parts.append(
            f"SELECT '{table}' AS table_name, CAST(count(*) AS BIGINT) AS row_count, "
            f"CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS BIGINT) AS distinct_rows, "
            f"CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS BIGINT) AS repeated_rows, "
            f"CAST(count(DISTINCT \"{first}\") AS BIGINT) AS first_column_distinct, "
            f"CAST(count(*) FILTER (WHERE \"{first}\" IS NULL) AS BIGINT) AS first_column_nulls FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


SOURCE_NULL_PROFILE_SQL = _profile_sql()
SOURCE_DUPLICATE_SUMMARY_SQL = _duplicates_sql()

REJECTED_ROWS_QUARANTINE_SQL = """
SELECT source_table, reason, CAST(count(*) AS BIGINT) AS rejected_rows FROM (
  SELECT 'customers' AS source_table, 'customer_id' AS reason FROM customers WHERE customer_id IS NULL
  UNION ALL SELECT 'geolocation', 'geolocation_zip_code_prefix' FROM geolocation
    WHERE geolocation_zip_code_prefix IS NULL
  UNION ALL SELECT 'order_items', 'order_id' FROM order_items WHERE order_id IS NULL
  UNION ALL SELECT 'order_payments', CASE WHEN order_id IS NULL THEN 'order_id' ELSE 'payment_value' END
    FROM order_payments WHERE order_id IS NULL OR payment_value IS NULL OR payment_value <= 0
  UNION ALL SELECT 'order_reviews', CASE WHEN review_id IS NULL THEN 'review_id' ELSE 'review_score' END
    FROM order_reviews WHERE review_id IS NULL OR review_score IS NULL OR review_score NOT BETWEEN 1 AND 5
  UNION ALL SELECT 'shop_orders', CASE WHEN order_id IS NULL THEN 'order_id' ELSE 'customer_id' END
    FROM shop_orders WHERE order_id IS NULL OR customer_id IS NULL
  UNION ALL SELECT 'products', 'product_id' FROM products WHERE product_id IS NULL
  UNION ALL SELECT 'sellers', 'seller_id' FROM sellers WHERE seller_id IS NULL
  UNION ALL SELECT 'category_translation', 'product_category_name' FROM category_translation
    WHERE product_category_name IS NULL
) GROUP BY 1, 2
"""


def _orphans_sql() -> str:
    from marketlake.operators.cleaning import CLEAN_SQL, with_sql

    cte = {
        "orders": "c_orders",
        "order_items": "c_order_items",
        "order_payments": "c_order_payments",
        "order_reviews": "c_order_reviews",
        "customers": "c_customers",
        "products": "c_products",
        "sellers": "c_sellers",
        "product_category_translation": "c_translation",
    }
    parts = []
    for relation, child, ck, parent, pk in REFERENCES:
        parts.append(
            f"SELECT '{relation}' AS relation, CAST(count(*) AS BIGINT) AS orphan_rows, "
            f"CAST(count(DISTINCT ch.{ck}) AS BIGINT) AS orphan_keys FROM {cte[child]} ch "
            f"WHERE ch.{ck} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {cte[parent]} pa WHERE pa.{pk} = ch.{ck})"
        )
    return with_sql(CLEAN_SQL, "\nUNION ALL\n".join(parts))


ORPHAN_REFERENCES_SQL = _orphans_sql()


def _clean(body: str) -> str:
    from marketlake.operators.cleaning import CLEAN_SQL, with_sql

    return with_sql(CLEAN_SQL, body)


REVIEW_ID_REUSE_SQL = _clean("""
SELECT review_id, CAST(count(DISTINCT order_id) AS BIGINT) AS order_count, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT review_score) AS BIGINT) AS score_count
FROM c_order_reviews GROUP BY 1 HAVING count(DISTINCT order_id) > 1
""")

CUSTOMER_ID_CONFLICTS_SQL = _clean("""
SELECT v.customer_id, CAST(v.n AS BIGINT) AS version_count, CAST(r.n AS BIGINT) AS row_count
FROM (SELECT customer_id, count(*) AS n FROM (SELECT DISTINCT customer_id, customer_unique_id, customer_city,
        customer_state, zip_code_prefix FROM c_customers) GROUP BY 1 HAVING count(*) > 1) v
JOIN (SELECT customer_id, count(*) AS n FROM c_customers GROUP BY 1) r ON v.customer_id = r.customer_id
""")

PAYMENT_ITEM_RECONCILIATION_SQL = _clean("""
SELECT o.order_id, CAST(coalesce(i.n, 0) AS BIGINT) AS item_rows, CAST(coalesce(p.n, 0) AS BIGINT) AS payment_rows,
       CAST(i.t AS DECIMAL(28,2)) AS items_total, CAST(p.t AS DECIMAL(28,2)) AS payments_total,
       CAST(p.t - i.t AS DECIMAL(29,2)) AS difference
FROM (SELECT DISTINCT order_id FROM c_orders) o
LEFT JOIN (SELECT order_id, count(*) AS n, sum(price + freight_value) AS t FROM c_order_items GROUP BY 1) i
  ON o.order_id = i.order_id
LEFT JOIN (SELECT order_id, count(*) AS n, sum(payment_value) AS t FROM c_order_payments GROUP BY 1) p
  ON o.order_id = p.order_id
""")

ZIP_CENTROIDS_SQL = _clean("""
SELECT zip_code_prefix, CAST(count(*) AS BIGINT) AS point_rows,
       CAST(count(DISTINCT (latitude, longitude)) AS BIGINT) AS distinct_points,
       CAST(avg(CAST(latitude AS DOUBLE)) AS DECIMAL(28,24)) AS avg_lat,
       CAST(avg(CAST(longitude AS DOUBLE)) AS DECIMAL(28,24)) AS avg_lng,
       CAST(count(DISTINCT city) AS BIGINT) AS city_spellings
FROM c_geolocation GROUP BY 1
""")

UNTRANSLATED_CATEGORIES_SQL = _clean("""
, u AS (SELECT product_id, product_category_name FROM c_products p
        WHERE product_category_name IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM c_translation t WHERE t.product_category_name = p.product_category_name))
SELECT u.product_category_name, CAST(count(DISTINCT u.product_id) AS BIGINT) AS product_count,
       CAST(coalesce(any_value(ic.n), 0) AS BIGINT) AS item_rows
FROM u LEFT JOIN (SELECT u2.product_category_name, count(*) AS n FROM c_order_items i
                  JOIN u u2 ON i.product_id = u2.product_id GROUP BY 1) ic
  ON u.product_category_name = ic.product_category_name
GROUP BY 1
""")
