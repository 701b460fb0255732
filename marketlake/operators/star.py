"""The star schema: four dimensions with surrogate keys and the sales fact.

Dimensions hold only the members seen in enriched orders or items.  Keys
are dense and derived from the row contents (see
:func:`marketlake.operators.keys.bucket_ids`), so a rebuild over unchanged
data gives the same keys; the fact is always rebuilt with its dimensions.

A natural key with two attribute sets, or a NULL natural key, makes the
surrogate key expression raise, so any job that reads the dimension fails
instead of silently dropping or duplicating a member; no extra pass is
needed to check it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.functions.columns import is_weekend, padded_day_name, padded_month_name
from marketlake.operators.checks import check_foreign_keys
from marketlake.operators.keys import bucket_ids

DIM_CUSTOMER_ATTRS = ("customer_id", "customer_city", "customer_state", "zip_code_prefix")
DIM_PRODUCT_ATTRS = (
    "product_id",
    "product_category_name",
    "product_category_en",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)
DIM_SELLER_ATTRS = ("seller_id", "seller_city", "seller_state")

FACT_COLUMNS = (
    "sale_id",
    "order_id",
    "order_item_id",
    "date_id",
    "customer_sk",
    "product_sk",
    "seller_sk",
    "price",
    "freight_value",
    "total_item_amount",
    "payment_total",
    "delivery_days",
    "delivery_delay_days",
    "review_score",
    "order_status",
)

FACT_SCHEMA = T.StructType(
    [
        T.StructField("sale_id", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("order_item_id", T.IntegerType()),
        T.StructField("date_id", T.LongType()),
        T.StructField("customer_sk", T.LongType()),
        T.StructField("product_sk", T.LongType()),
        T.StructField("seller_sk", T.LongType()),
        T.StructField("price", T.DecimalType(18, 2)),
        T.StructField("freight_value", T.DecimalType(18, 2)),
        T.StructField("total_item_amount", T.DecimalType(19, 2)),
        T.StructField("payment_total", T.DecimalType(28, 2)),
        T.StructField("delivery_days", T.IntegerType()),
        T.StructField("delivery_delay_days", T.IntegerType()),
        T.StructField("review_score", T.ShortType()),
        T.StructField("order_status", T.StringType()),
    ]
)

# Natural key and surrogate key per dimension.
DIMENSION_KEYS = {
    "dim_date": ("full_date", "date_id"),
    "dim_customer": ("customer_id", "customer_sk"),
    "dim_product": ("product_id", "product_sk"),
    "dim_seller": ("seller_id", "seller_sk"),
}


def date_candidates(orders_enriched: DataFrame) -> DataFrame:
    """Distinct calendar dates of non-NULL purchase times."""
    return (
        orders_enriched.where(F.col("order_purchase_timestamp").isNotNull())
        .select(F.to_date("order_purchase_timestamp").alias("full_date"))
        .distinct()
    )


def customer_candidates(orders_enriched: DataFrame) -> DataFrame:
    """Distinct customer attribute sets seen in enriched orders."""
    return orders_enriched.select(*DIM_CUSTOMER_ATTRS).distinct()


def product_candidates(items_enriched: DataFrame) -> DataFrame:
    """Distinct product attribute sets of items with a product id."""
    return items_enriched.where(F.col("product_id").isNotNull()).select(*DIM_PRODUCT_ATTRS).distinct()


def seller_candidates(items_enriched: DataFrame) -> DataFrame:
    """Distinct seller attribute sets of items with a seller id."""
    return items_enriched.where(F.col("seller_id").isNotNull()).select(*DIM_SELLER_ATTRS).distinct()


def _checked_dimension(candidates: DataFrame, table: str, attrs: tuple[str, ...], numbered: bool) -> DataFrame:
    natural, surrogate = DIMENSION_KEYS[table]
    rest = attrs[1:]
    # Two attribute sets for one key show as a smallest and a largest set that differ.
    per_key = candidates.groupBy(natural).agg(
        F.min(F.struct(*rest)).alias("_ml_low"), F.max(F.struct(*rest)).alias("_ml_attrs")
    ).withColumn("_ml_sets", F.when(F.col("_ml_low").eqNullSafe(F.col("_ml_attrs")), 1).otherwise(2))
    if numbered:
        rows = bucket_ids(per_key, surrogate, [natural], rows_distinct=True, checkpoint=True)
    else:
        rows = per_key.withColumn(surrogate, F.col(natural))
    problem = F.concat(F.lit(f"{table}: {natural} "), F.coalesce(F.col(natural), F.lit("NULL")))

    def guarded(c: str) -> Column:
        # Both keys carry the check, so a join on either one evaluates it.
        return (
            F.when(F.col(natural).isNull(), F.raise_error(F.concat(problem, F.lit(" is NULL"))))
            .when(F.col("_ml_sets") > 1, F.raise_error(F.concat(problem, F.lit(" has several attribute sets"))))
            .otherwise(F.col(c))
        )

    return rows.select(
        guarded(surrogate).alias(surrogate),
        guarded(natural).alias(natural),
        *[F.col("_ml_attrs").getField(c).alias(c) for c in rest],
    )


def dim_date(orders_enriched: DataFrame, numbered: bool = True) -> DataFrame:
    """One row per purchase date with calendar attributes; date_id follows date order from 1.

    Reports only join on the keys of dimensions.  Without ``numbered``, a
    dimension's surrogate key is its natural key, which saves them the numbering.
    """
    dates = date_candidates(orders_enriched)
    month_index = F.year("full_date") * 12 + F.month("full_date")
    if numbered:
        dates = bucket_ids(dates, "date_id", ["full_date"], bucket=month_index, rows_distinct=True)
    else:
        dates = dates.withColumn("date_id", F.col("full_date"))
    d = F.col("full_date")
    return dates.select(
        "date_id",
        "full_date",
        F.year(d).cast("smallint").alias("year"),
        F.quarter(d).cast("smallint").alias("quarter"),
        F.month(d).cast("smallint").alias("month"),
        padded_month_name(d).alias("month_name"),
        F.weekofyear(d).cast("smallint").alias("week"),
        F.dayofmonth(d).cast("smallint").alias("day"),
        padded_day_name(d).alias("day_name"),
        is_weekend(d).alias("is_weekend"),
    )


def dim_customer(orders_enriched: DataFrame, numbered: bool = True) -> DataFrame:
    """Customers seen in enriched orders; fails if an id carries two attribute sets or is NULL."""
    return _checked_dimension(customer_candidates(orders_enriched), "dim_customer", DIM_CUSTOMER_ATTRS, numbered)


def dim_product(items_enriched: DataFrame, numbered: bool = True) -> DataFrame:
    """Products seen in enriched items (unknown ids with NULL attributes); fails on a repeated id."""
    return _checked_dimension(product_candidates(items_enriched), "dim_product", DIM_PRODUCT_ATTRS, numbered)


def dim_seller(items_enriched: DataFrame, numbered: bool = True) -> DataFrame:
    """Sellers seen in enriched items (unknown ids with NULL city and state); fails on a repeated id."""
    return _checked_dimension(seller_candidates(items_enriched), "dim_seller", DIM_SELLER_ATTRS, numbered)


def fact_rows(
    items_enriched: DataFrame,
    orders_enriched: DataFrame,
    dates: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    sellers: DataFrame,
    reviews: DataFrame,
) -> DataFrame:
    """Fact rows without ``sale_id``.

    Order-level keys are attached to the (smaller) order rows and item-level
    keys to the items before the two meet on order_id, where the reviews
    join too; the three order_id joins share one partitioning.
    """
    order_side = (
        orders_enriched.select(
            "order_id",
            "customer_id",
            F.to_date("order_purchase_timestamp").alias("full_date"),
            F.col("total_amount").alias("payment_total"),
            "delivery_days",
            "delivery_delay_days",
            "order_status",
        )
        .join(dates.select("full_date", "date_id"), "full_date", "inner")
        .join(customers.select("customer_id", "customer_sk"), "customer_id", "inner")
    )
    item_side = (
        items_enriched.select(
            "order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value", "total_item_amount"
        )
        .join(products.select("product_id", "product_sk"), "product_id", "left")
        .join(sellers.select("seller_id", "seller_sk"), "seller_id", "left")
    )
    review_side = reviews.select("order_id", "review_score")
    joined = item_side.join(order_side, "order_id", "inner").join(review_side, "order_id", "left")
    return joined.select(*FACT_COLUMNS[1:])


def fact_sales(
    items_enriched: DataFrame,
    orders_enriched: DataFrame,
    dates: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    sellers: DataFrame,
    reviews: DataFrame,
) -> DataFrame:
    """The sales fact at item-by-review grain, with surrogate keys and a dense ``sale_id``."""
    rows = fact_rows(items_enriched, orders_enriched, dates, customers, products, sellers, reviews)
    # Numbering reads the rows twice (bucket counts, then ids): the distinct
    # rows are checkpointed once rather than joining twice.
    return bucket_ids(rows, "sale_id", list(FACT_COLUMNS[1:]), checkpoint=True).select(*FACT_COLUMNS)


def fact_key_violations(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Fact keys with no dimension row, for all four dimensions."""
    return check_foreign_keys(fact, {surrogate: dims[table] for table, (_, surrogate) in DIMENSION_KEYS.items()})


# SQL over the source tables stating the date dimension and the candidate-key check.
def _sql(body: str) -> str:
    from marketlake.operators.curated import curated_sql

    return curated_sql(body)


DIM_DATE_SQL = _sql("""
, d AS (SELECT DISTINCT CAST(order_purchase_timestamp AS DATE) AS full_date FROM orders_enriched
        WHERE order_purchase_timestamp IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY full_date) AS BIGINT) AS date_id, full_date,
       CAST(year(full_date) AS SMALLINT) AS year, CAST(quarter(full_date) AS SMALLINT) AS quarter,
       CAST(month(full_date) AS SMALLINT) AS month, rpad(strftime(full_date, '%B'), 9, ' ') AS month_name,
       CAST(weekofyear(full_date) AS SMALLINT) AS week, CAST(day(full_date) AS SMALLINT) AS day,
       rpad(strftime(full_date, '%A'), 9, ' ') AS day_name, dayofweek(full_date) IN (0, 6) AS is_weekend
FROM d
""")

DIMENSION_UNIQUE_CHECK_SQL = _sql("""
SELECT 'dim_customer' AS table_name, customer_id AS key_value, CAST(count(*) AS BIGINT) AS row_count
FROM (SELECT DISTINCT customer_id, customer_city, customer_state, zip_code_prefix FROM orders_enriched)
GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'dim_product', product_id, CAST(count(*) AS BIGINT)
FROM (SELECT DISTINCT product_id, product_category_name, product_category_en, product_weight_g, product_length_cm,
             product_height_cm, product_width_cm FROM order_items_enriched WHERE product_id IS NOT NULL)
GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'dim_seller', seller_id, CAST(count(*) AS BIGINT)
FROM (SELECT DISTINCT seller_id, seller_city, seller_state FROM order_items_enriched WHERE seller_id IS NOT NULL)
GROUP BY 2 HAVING count(*) > 1
""")
