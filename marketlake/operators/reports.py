"""Dashboard reports over the lines of the sales fact.

Revenue is the item price without freight and with no status filter; a
line is an item per review, so an item with two reviews counts twice.
Lines come from a published warehouse or straight from the cleaned tables.
All four reports are sums by one attribute, so one aggregate with a grouping
set for each makes them in a single pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.columns import padded_month_name, period_label
from marketlake.operators import star
from marketlake.operators.curated import curated_sql

LINE_COLUMNS = ("order_id", "full_date", "customer_state", "category", "price", "review_score")
GROUPS = ("month", "category", "customer_state", "review_score")


def published_lines(fact: DataFrame, dim_date: DataFrame, dim_customer: DataFrame, dim_product: DataFrame) -> DataFrame:
    """The lines of a published fact; the attributes that a report doesn't use are not read."""
    dated = fact.join(dim_date.select("date_id", "full_date"), "date_id").join(dim_customer.select("customer_sk", "customer_state"), "customer_sk")
    categories = dim_product.select("product_sk", F.col("product_category_en").alias("category"))
    return dated.join(categories, "product_sk", "left").select(*LINE_COLUMNS)


def once(table: DataFrame, dimension: str, attributes: tuple[str, ...]) -> DataFrame:
    """One row for each key of a source table: its attributes, its number of rows, and whether they differ."""
    key, *rest = attributes
    rows = table.groupBy(key).agg(F.min(F.struct(*rest)).alias("low"), F.max(F.struct(*rest)).alias("high"), F.count("*").alias(f"{dimension}_copies"))
    return rows.select(key, "high.*", f"{dimension}_copies", (~F.col("low").eqNullSafe(F.col("high"))).alias(f"{dimension}_differs"))


def joined_once(rows: DataFrame, table: DataFrame, dimension: str, attributes: tuple[str, ...], how: str) -> DataFrame:
    """Rows with the attributes of a key, repeated as often as its source row; fails where a key in use has two attribute sets."""
    key, copies = attributes[0], f"{dimension}_copies"
    # The order's id keeps the check behind the join, so that keys without orders don't fail.
    problem = F.raise_error(F.concat_ws(" ", F.lit(f"{dimension}: {key}"), key, F.lit("of order"), "order_id", F.lit("has several attribute sets")))
    met = rows.join(once(table, dimension, attributes), key, how)
    sound = met.where(F.when(F.col(f"{dimension}_differs"), problem.cast("boolean")).otherwise(True))
    return sound.withColumn(copies, F.explode(F.array_repeat(F.lit(0), F.coalesce(F.col(copies), F.lit(1)).cast("int"))))


def source_lines(cleaned: dict[str, DataFrame]) -> DataFrame:
    """The lines that the fact would have, from the cleaned tables, each read once.

    Nothing is numbered or stored.  As in the star schema, a customer, product
    or seller with two attribute sets is an error.
    """
    named = cleaned["products"].join(
        cleaned["product_category_translation"].select("product_category_name", "product_category_name_english"), "product_category_name", "left"
    ).withColumn("product_category_en", F.coalesce("product_category_name_english", "product_category_name"))
    items = cleaned["order_items"].select("order_id", "product_id", "seller_id", "price")
    items = joined_once(items, named, "dim_product", star.DIM_PRODUCT_ATTRS, "left")
    items = joined_once(items, cleaned["sellers"], "dim_seller", star.DIM_SELLER_ATTRS, "left")
    orders = cleaned["orders"].where(F.col("order_purchase_timestamp").isNotNull())
    orders = orders.select("order_id", "customer_id", F.to_date("order_purchase_timestamp").alias("full_date"))
    orders = joined_once(orders, cleaned["customers"], "dim_customer", star.DIM_CUSTOMER_ATTRS, "inner")
    lines = items.join(orders, "order_id").join(cleaned["order_reviews"].select("order_id", "review_score"), "order_id", "left")
    return lines.withColumnRenamed("product_category_en", "category").select(*LINE_COLUMNS)


def _month() -> Column:
    return F.trunc("full_date", "month").alias("month")


def _sums() -> list[Column]:
    return [F.sum("price").alias("revenue"), F.count(F.lit(1)).alias("cnt")]


def top_k(df: DataFrame, measure: str, k: int, tie_key: str) -> DataFrame:
    """The k rows with the largest measure, NULL ranking first, ties by ``tie_key`` ascending."""
    return df.orderBy(F.desc_nulls_first(measure), F.asc_nulls_last(tie_key)).limit(k)


def _by_month(totals: DataFrame) -> DataFrame:
    year, month = F.year("month").cast("smallint").alias("year"), F.month("month").cast("smallint").alias("month")
    named = totals.select(year, month, padded_month_name("month").alias("month_name"), "revenue")
    return named.withColumn("label", period_label("month_name", "year")).orderBy("year", "month")


def _by_category(totals: DataFrame, k: int = 10) -> DataFrame:
    return top_k(totals.where(F.col("category").isNotNull()).select("category", "revenue"), "revenue", k, "category")


def _by_score(totals: DataFrame) -> DataFrame:
    return totals.where(F.col("review_score").isNotNull()).select("review_score", "cnt").orderBy("review_score")


def _by_state(totals: DataFrame, k: int = 10) -> DataFrame:
    return top_k(totals.where(F.col("customer_state").isNotNull()).select("customer_state", "revenue"), "revenue", k, "customer_state")


def monthly_revenue(lines: DataFrame) -> DataFrame:
    """Sum of price per calendar month in time order, with a 'January 2023' label."""
    return _by_month(lines.groupBy(_month()).agg(*_sums()))


def top_categories(lines: DataFrame, k: int = 10) -> DataFrame:
    """The k categories (English where translated) with the highest revenue."""
    return _by_category(lines.groupBy("category").agg(*_sums()), k)


def review_distribution(lines: DataFrame) -> DataFrame:
    """Lines per non-NULL review score, in score order."""
    return _by_score(lines.groupBy("review_score").agg(*_sums()))


def top_states(lines: DataFrame, k: int = 10) -> DataFrame:
    """The k customer states with the highest revenue."""
    return _by_state(lines.groupBy("customer_state").agg(*_sums()), k)


def all_reports(lines: DataFrame) -> dict[str, DataFrame]:
    """The four reports by name, from one pass over the lines; their sums, a row for each group, are checkpointed."""
    rows = lines.select(_month(), *LINE_COLUMNS)
    totals = rows.groupingSets([[group] for group in GROUPS], *GROUPS).agg(*_sums(), F.grouping_id().alias("set")).checkpoint()
    made = {"monthly_revenue": _by_month, "top_categories": _by_category, "top_states": _by_state, "review_distribution": _by_score}
    # A set's number has a bit for each column that it leaves out, the first column's highest.
    return {name: report(totals.where(F.col("set") == 15 - (8 >> place))) for place, (name, report) in enumerate(made.items())}


# The fact by natural keys: dimensions are one row per natural key, so joining them only
# drops orders without a purchase date.
FACT_BY_NATURAL_KEY_SQL = """
SELECT i.order_id, i.order_item_id, CAST(o.order_purchase_timestamp AS DATE) AS full_date,
       o.customer_id, o.customer_state, i.product_id, i.product_category_en, i.seller_id,
       i.price, i.freight_value, i.total_item_amount, o.total_amount AS payment_total,
       o.delivery_days, o.delivery_delay_days, r.review_score, o.order_status
FROM order_items_enriched i
JOIN orders_enriched o ON i.order_id = o.order_id
LEFT JOIN c_order_reviews r ON i.order_id = r.order_id
WHERE o.order_purchase_timestamp IS NOT NULL
"""

MONTHLY_REVENUE_SQL = curated_sql(f"""
, fact AS ({FACT_BY_NATURAL_KEY_SQL})
SELECT CAST(year(full_date) AS SMALLINT) AS year, CAST(month(full_date) AS SMALLINT) AS month,
       rpad(strftime(full_date, '%B'), 9, ' ') AS month_name,
       CAST(sum(price) AS DECIMAL(28,2)) AS revenue,
       strftime(full_date, '%B') || ' ' || CAST(year(full_date) AS VARCHAR) AS label
FROM fact GROUP BY 1, 2, 3, 5 ORDER BY 1, 2
""")

TOP_CATEGORIES_SQL = curated_sql(f"""
, fact AS ({FACT_BY_NATURAL_KEY_SQL})
SELECT product_category_en AS category, CAST(sum(price) AS DECIMAL(28,2)) AS revenue
FROM fact WHERE product_id IS NOT NULL AND product_category_en IS NOT NULL
GROUP BY 1 ORDER BY revenue DESC NULLS FIRST, category ASC LIMIT 10
""")

REVIEW_DISTRIBUTION_SQL = curated_sql(f"""
, fact AS ({FACT_BY_NATURAL_KEY_SQL})
SELECT review_score, CAST(count(*) AS BIGINT) AS cnt
FROM fact WHERE review_score IS NOT NULL GROUP BY 1 ORDER BY 1
""")

TOP_STATES_SQL = curated_sql(f"""
, fact AS ({FACT_BY_NATURAL_KEY_SQL})
SELECT customer_state, CAST(sum(price) AS DECIMAL(28,2)) AS revenue
FROM fact WHERE customer_state IS NOT NULL
GROUP BY 1 ORDER BY revenue DESC NULLS FIRST, customer_state ASC LIMIT 10
""")

MONTHLY_REVENUE_ROWS_SQL = f"""
, fact AS ({FACT_BY_NATURAL_KEY_SQL}),
mr AS (SELECT CAST(year(full_date) AS SMALLINT) AS year, CAST(month(full_date) AS SMALLINT) AS month,
              CAST(sum(price) AS DECIMAL(28,2)) AS revenue FROM fact GROUP BY 1, 2)
"""

CUMULATIVE_MONTHLY_REVENUE_SQL = curated_sql(f"""
{MONTHLY_REVENUE_ROWS_SQL}
SELECT year, month, revenue,
       CAST(sum(revenue) OVER (ORDER BY year, month ROWS UNBOUNDED PRECEDING) AS DECIMAL(38,2)) AS cumulative_revenue,
       lag(revenue) OVER (ORDER BY year, month) AS previous_revenue,
       CAST(revenue - lag(revenue) OVER (ORDER BY year, month) AS DECIMAL(29,2)) AS change
FROM mr ORDER BY year, month
""")

CATEGORY_REVENUE_GROWTH_SQL = curated_sql("""
, cm AS (SELECT CAST(year(o.order_purchase_timestamp) AS INTEGER) AS year,
                CAST(month(o.order_purchase_timestamp) AS INTEGER) AS month,
                i.product_category_en AS category, CAST(sum(i.price) AS DECIMAL(28,2)) AS revenue
         FROM order_items_enriched i JOIN orders_enriched o ON i.order_id = o.order_id
         WHERE o.order_purchase_timestamp IS NOT NULL GROUP BY 1, 2, 3)
SELECT c.year, c.month, c.category, c.revenue, p.revenue AS previous_revenue,
       CASE WHEN p.revenue <> 0 THEN CAST(c.revenue AS DOUBLE) / CAST(p.revenue AS DOUBLE) - 1 END AS growth
FROM cm c LEFT JOIN cm p
  ON c.category IS NOT DISTINCT FROM p.category AND c.year * 12 + c.month - 1 = p.year * 12 + p.month
""")

DASHBOARD_REPORTS_SQL = curated_sql(f"""
, fact AS ({FACT_BY_NATURAL_KEY_SQL})
SELECT 'monthly_revenue' AS report_name,
       CAST(count(DISTINCT (year(full_date), month(full_date))) AS BIGINT) AS row_count FROM fact
UNION ALL SELECT 'top_categories', CAST(least(10, count(DISTINCT product_category_en)) AS BIGINT) FROM fact
  WHERE product_id IS NOT NULL
UNION ALL SELECT 'review_distribution', CAST(count(DISTINCT review_score) AS BIGINT) FROM fact
UNION ALL SELECT 'top_states', CAST(least(10, count(DISTINCT customer_state)) AS BIGINT) FROM fact
""")
