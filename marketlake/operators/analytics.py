"""Analyses over the processed and curated tables.

Every analysis is a join followed by a grouped aggregate, so Spark combines
partial aggregates on the map side before shuffling; a seller or person
holding a large share of the rows therefore never lands whole in one task.
Distinct counts are planned by Spark as two aggregation levels.  Windows are
used only over results bounded by the calendar (months) or by a top-k.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.columns import elapsed_hours, great_circle_km, on_time, whole_days


def _ym(ts: str) -> list[Column]:
    return [F.year(ts).alias("year"), F.month(ts).alias("month")]


def _delivered(orders: DataFrame) -> DataFrame:
    return orders.where((F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNotNull())


def _items_with_orders(items_enriched: DataFrame, orders_enriched: DataFrame) -> DataFrame:
    return items_enriched.join(orders_enriched.drop("zip_code_prefix"), "order_id", "inner")


def seller_scorecard(items: DataFrame, orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per seller: items, orders, revenue, freight, delivered and on-time orders, mean review score."""
    sold = items.where(F.col("seller_id").isNotNull())
    volume = sold.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("item_rows"),
        F.count_distinct("order_id").alias("order_count"),
        F.sum("price").alias("revenue"),
        F.sum("freight_value").alias("freight_total"),
    )
    delivered = (F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNotNull()
    order_flags = orders.groupBy("order_id").agg(
        F.max(delivered.cast("int")).alias("delivered"),
        F.max((delivered & on_time("order_delivered_customer_date", "order_estimated_delivery_date")).cast("int")).alias(
            "on_time"
        ),
    )
    review_stats = reviews.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.sum("review_score").alias("score_sum"), F.count("review_score").alias("score_count")
    )
    per_order = (
        sold.select("seller_id", "order_id")
        .distinct()
        .join(order_flags, "order_id", "left")
        .join(review_stats, "order_id", "left")
        .groupBy("seller_id")
        .agg(
            F.coalesce(F.sum("delivered"), F.lit(0)).cast("long").alias("delivered_orders"),
            F.coalesce(F.sum("on_time"), F.lit(0)).cast("long").alias("on_time_orders"),
            (F.sum("score_sum").cast("double") / F.sum("score_count")).alias("avg_review_score"),
        )
    )
    return volume.join(per_order, "seller_id", "inner").select(
        "seller_id",
        "item_rows",
        "order_count",
        "revenue",
        "freight_total",
        "delivered_orders",
        "on_time_orders",
        "avg_review_score",
    )


def seller_monthly_scorecard(items: DataFrame, orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per seller and purchase month: item rows, revenue, delivered and late orders, mean review score."""
    month = ["order_id", "year", "month"]
    delivered = (F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNotNull()
    late = delivered & (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date"))
    placed = (
        orders.where(F.col("order_purchase_timestamp").isNotNull())
        .groupBy("order_id", F.year("order_purchase_timestamp").alias("year"), F.month("order_purchase_timestamp").alias("month"))
        .agg(F.count_if(delivered).alias("delivered"), F.count_if(late).alias("late"))
    )
    scores = reviews.groupBy("order_id").agg(F.sum("review_score").alias("score_sum"), F.count("review_score").alias("score_count"))
    # One row per seller, order and month before the months are summed, so repeated items count once as an order.
    per_order = (
        items.where(F.col("seller_id").isNotNull())
        .groupBy("seller_id", "order_id")
        .agg(F.count(F.lit(1)).alias("item_rows"), F.sum("price").alias("revenue"))
        .join(placed.select(*month, "delivered", "late"), "order_id", "inner")
        .join(scores, "order_id", "left")
    )
    return per_order.groupBy("seller_id", "year", "month").agg(
        F.sum("item_rows").alias("item_rows"),
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
        F.count_if(F.col("delivered") > 0).alias("delivered_orders"),
        F.count_if(F.col("late") > 0).alias("late_orders"),
        (F.sum("score_sum").cast("double") / F.nullif(F.sum("score_count"), F.lit(0))).alias("avg_review_score"),
    )


def freight_per_kg_by_route(items: DataFrame, products: DataFrame, sellers: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Freight paid per kilogram of product weight from each seller state to each customer state.

    Items without freight or a weight above 0 have no rate and are left out.
    """
    weighed = products.where(F.col("product_weight_g") > 0).select("product_id", "product_weight_g")
    buyers = orders.join(customers, "customer_id", "inner").select("order_id", "customer_state").distinct()
    shipped = (
        items.where(F.col("freight_value").isNotNull())
        .join(weighed, "product_id", "inner")
        .join(sellers.select("seller_id", "seller_state"), "seller_id", "left")
        .join(buyers, "order_id", "inner")
    )
    totals = shipped.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("item_rows"),
        F.sum("freight_value").alias("freight_total"),
        (F.sum("product_weight_g").cast("double") / 1000).alias("weight_kg"),
    )
    return totals.withColumn("freight_per_kg", F.col("freight_total").cast("double") / F.col("weight_kg"))


def fact_revenue_reconciliation(items: DataFrame, fact: DataFrame) -> DataFrame:
    """Orders whose items the fact leaves out or repeats, with the revenue this loses or adds."""

    def totals(rows: DataFrame, name: str) -> DataFrame:
        revenue = F.coalesce(F.sum("price"), F.lit(0)).cast("decimal(28,2)")
        return rows.groupBy("order_id").agg(F.count(F.lit(1)).alias(f"{name}_rows"), revenue.alias(f"{name}_revenue"))

    both = totals(items, "item").join(totals(fact, "fact"), "order_id", "left").fillna(0, ["fact_rows"])
    fact_revenue = F.coalesce("fact_revenue", F.lit(0)).cast("decimal(28,2)")
    return both.where(F.col("item_rows") != F.col("fact_rows")).select(
        "order_id", "item_rows", "fact_rows", "item_revenue", fact_revenue.alias("fact_revenue"),
        (fact_revenue - F.col("item_revenue")).cast("decimal(29,2)").alias("difference"),
    )


def category_monthly_revenue(items_enriched: DataFrame, orders_enriched: DataFrame) -> DataFrame:
    """Item rows and revenue per purchase month and category (English where translated)."""
    joined = _items_with_orders(items_enriched, orders_enriched).where(
        F.col("order_purchase_timestamp").isNotNull()
    )
    return joined.groupBy(*_ym("order_purchase_timestamp"), F.col("product_category_en").alias("category")).agg(
        F.count(F.lit(1)).alias("item_rows"), F.sum("price").alias("revenue")
    )


def state_monthly_revenue(items_enriched: DataFrame, orders_enriched: DataFrame) -> DataFrame:
    """Distinct orders and buyers and revenue per customer state and purchase month."""
    joined = _items_with_orders(items_enriched, orders_enriched).where(
        F.col("order_purchase_timestamp").isNotNull()
    )
    return joined.groupBy(*_ym("order_purchase_timestamp"), "customer_state").agg(
        F.count_distinct("order_id").alias("order_count"),
        F.count_distinct("customer_unique_id").alias("buyer_count"),
        F.sum("price").alias("revenue"),
    )


def _purchases(orders: DataFrame) -> DataFrame:
    return (
        orders.where(F.col("order_purchase_timestamp").isNotNull())
        .select("order_id", "order_purchase_timestamp")
        .distinct()
    )


def payment_type_mix_monthly(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Payment rows, distinct orders and value per payment type (as stored) and purchase month."""
    joined = payments.join(_purchases(orders), "order_id", "inner")
    return joined.groupBy(*_ym("order_purchase_timestamp"), "payment_type").agg(
        F.count(F.lit(1)).alias("payment_rows"),
        F.count_distinct("order_id").alias("order_count"),
        F.sum("payment_value").alias("value_total"),
    )


def installment_distribution(payments: DataFrame) -> DataFrame:
    """Payment rows, value and mean value per payment type and installment count."""
    grouped = payments.groupBy("payment_type", "payment_installments").agg(
        F.count(F.lit(1)).alias("payment_rows"), F.sum("payment_value").alias("value_total")
    )
    return grouped.withColumn(
        "avg_value", (F.col("value_total") / F.col("payment_rows").cast("decimal(20,0)")).cast("decimal(32,6)")
    )


def delivery_delay_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivered orders, on-time orders and mean delivery and delay days per customer state."""
    tuples = (
        _delivered(orders)
        .join(customers.select("customer_id", "customer_state"), "customer_id", "inner")
        .select(
            "order_id",
            "customer_state",
            "order_purchase_timestamp",
            "order_delivered_customer_date",
            "order_estimated_delivery_date",
        )
        .distinct()
    )
    return tuples.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.count_if(F.col("order_delivered_customer_date") <= F.col("order_estimated_delivery_date")).alias(
            "on_time_orders"
        ),
        F.avg(whole_days("order_delivered_customer_date", "order_purchase_timestamp")).alias("avg_delivery_days"),
        F.avg(whole_days("order_delivered_customer_date", "order_estimated_delivery_date")).alias("avg_delay_days"),
    )


def seller_customer_state_flows(items_enriched: DataFrame, orders_enriched: DataFrame) -> DataFrame:
    """Items, revenue and freight from each seller state to each customer state."""
    joined = _items_with_orders(items_enriched, orders_enriched)
    return joined.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("item_rows"),
        F.sum("price").alias("revenue"),
        F.sum("freight_value").alias("freight_total"),
        F.avg("freight_value").cast("decimal(32,6)").alias("avg_freight"),
    )


def freight_share_by_category(items_enriched: DataFrame) -> DataFrame:
    """Share of freight in price plus freight per category, over items with both amounts."""
    priced = items_enriched.where(F.col("price").isNotNull() & F.col("freight_value").isNotNull())
    grouped = priced.groupBy(F.col("product_category_en").alias("category")).agg(
        F.count(F.lit(1)).alias("item_rows"),
        F.sum("price").alias("price_total"),
        F.sum("freight_value").alias("freight_total"),
    )
    paid = F.col("price_total") + F.col("freight_total")
    return grouped.withColumn(
        "freight_share", F.when(paid != 0, F.col("freight_total").cast("double") / paid.cast("double"))
    )


def review_score_by_delay(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Review rows, mean score and low scores per whole day of delivery delay."""
    tuples = (
        orders.where(
            (F.col("order_status") == "delivered")
            & F.col("order_delivered_customer_date").isNotNull()
            & F.col("order_estimated_delivery_date").isNotNull()
        )
        .select("order_id", "order_delivered_customer_date", "order_estimated_delivery_date")
        .distinct()
        .select("order_id", whole_days("order_delivered_customer_date", "order_estimated_delivery_date").alias("delay_days"))
    )
    joined = tuples.join(reviews.select("order_id", "review_score"), "order_id", "inner")
    return joined.groupBy("delay_days").agg(
        F.count(F.lit(1)).alias("review_rows"),
        F.avg("review_score").cast("double").alias("avg_score"),
        F.count_if(F.col("review_score") <= 2).alias("low_scores"),
    )


def _person_spend(orders_enriched: DataFrame) -> DataFrame:
    """Per person, the sum of total_amount over distinct (order_id, total_amount) pairs."""
    return (
        orders_enriched.where(F.col("customer_unique_id").isNotNull())
        .select("customer_unique_id", "order_id", "total_amount")
        .distinct()
        .groupBy("customer_unique_id")
        .agg(F.sum("total_amount").alias("spend"))
    )


def repeat_customers(orders_enriched: DataFrame) -> DataFrame:
    """Persons with at least two distinct orders: orders, customer ids, spend, first and last purchase."""
    persons = orders_enriched.where(F.col("customer_unique_id").isNotNull())
    activity = persons.groupBy("customer_unique_id").agg(
        F.count_distinct("order_id").alias("order_count"),
        F.count_distinct("customer_id").alias("customer_id_count"),
        F.min("order_purchase_timestamp").alias("first_purchase"),
        F.max("order_purchase_timestamp").alias("last_purchase"),
    ).where(F.col("order_count") >= 2)
    return activity.join(_person_spend(orders_enriched), "customer_unique_id", "inner").select(
        "customer_unique_id", "order_count", "customer_id_count", "spend", "first_purchase", "last_purchase"
    )


def customer_cohort_retention(orders_enriched: DataFrame) -> DataFrame:
    """Active persons per first-purchase month and months since, with the cohort's size."""
    person_months = (
        orders_enriched.where(
            F.col("customer_unique_id").isNotNull() & F.col("order_purchase_timestamp").isNotNull()
        )
        .select("customer_unique_id", F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("month"))
        .distinct()
    )
    cohorts = person_months.groupBy("customer_unique_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    offset = (
        (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    ).cast("int")
    active = (
        person_months.join(cohorts, "customer_unique_id", "inner")
        .groupBy("cohort_month", offset.alias("month_offset"))
        .agg(F.count(F.lit(1)).alias("active_buyers"))
    )
    return active.join(sizes, "cohort_month", "inner").select(
        "cohort_month", "month_offset", "active_buyers", "cohort_size"
    )


def order_status_funnel(orders: DataFrame) -> DataFrame:
    """Distinct orders per status (as stored) and purchase month."""
    return (
        orders.where(F.col("order_purchase_timestamp").isNotNull())
        .groupBy(*_ym("order_purchase_timestamp"), "order_status")
        .agg(F.count_distinct("order_id").alias("order_count"))
    )


def cumulative_monthly_revenue(monthly: DataFrame) -> DataFrame:
    """Monthly revenue with its running total and the change from the previous month with sales.

    The window spans the months of the result, a calendar-bounded handful of
    rows, so one ordered partition is fine.
    """
    order = Window.orderBy("year", "month")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    previous = F.lag("revenue").over(order)
    return monthly.select(
        "year",
        "month",
        "revenue",
        F.sum("revenue").over(running).cast("decimal(38,2)").alias("cumulative_revenue"),
        previous.alias("previous_revenue"),
        (F.col("revenue") - previous).alias("change"),
    ).orderBy("year", "month")


def category_revenue_growth(category_monthly: DataFrame) -> DataFrame:
    """Revenue growth of each category over its immediately preceding calendar month."""
    index = F.col("year") * 12 + F.col("month")
    per_category = Window.partitionBy("category").orderBy(index)
    prev_index = F.lag(index).over(per_category)
    prev_revenue = F.when(prev_index == index - 1, F.lag("revenue").over(per_category))
    with_prev = category_monthly.select("year", "month", "category", "revenue", prev_revenue.alias("previous_revenue"))
    growth = F.when(
        F.col("previous_revenue") != 0,
        F.col("revenue").cast("double") / F.col("previous_revenue").cast("double") - F.lit(1.0),
    )
    return with_prev.withColumn("growth", growth)


def _ranked(top: DataFrame, measure: str, tie_key: str) -> DataFrame:
    # Runs over the k rows a top-k left, so one ordered partition is fine.
    order = Window.orderBy(F.desc_nulls_first(measure), F.asc_nulls_last(tie_key))
    return top.withColumn("rank_no", F.row_number().over(order).cast("int"))


def top_customers(orders_enriched: DataFrame, k: int = 100) -> DataFrame:
    """The k persons with the highest spend, ties by customer_unique_id."""
    spend = _person_spend(orders_enriched).where(F.col("spend").isNotNull())
    orders = (
        orders_enriched.where(F.col("customer_unique_id").isNotNull())
        .groupBy("customer_unique_id")
        .agg(F.count_distinct("order_id").alias("order_count"))
    )
    top = (
        spend.join(orders, "customer_unique_id", "inner")
        .orderBy(F.desc("spend"), F.asc("customer_unique_id"))
        .limit(k)
    )
    return _ranked(top, "spend", "customer_unique_id").select(
        "rank_no", "customer_unique_id", "spend", "order_count"
    ).orderBy("rank_no")


def top_products(items_enriched: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the highest item revenue, ties by product_id."""
    per_product = (
        items_enriched.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.max("product_category_en").alias("category"),
            F.count(F.lit(1)).alias("item_rows"),
            F.sum("price").alias("revenue"),
        )
        .where(F.col("revenue").isNotNull())
    )
    top = per_product.orderBy(F.desc("revenue"), F.asc("product_id")).limit(k)
    return _ranked(top, "revenue", "product_id").select(
        "rank_no", "product_id", "category", "item_rows", "revenue"
    ).orderBy("rank_no")


def seller_customer_distance(
    items_enriched: DataFrame, orders_enriched: DataFrame, sellers: DataFrame, centroids: DataFrame
) -> DataFrame:
    """Mean and largest great-circle distance from seller to customer zip centroid, per customer state."""
    seller_zip = sellers.select("seller_id", F.col("zip_code_prefix").alias("seller_zip"))
    cent = centroids.select(
        "zip_code_prefix", F.col("avg_lat").cast("double").alias("lat"), F.col("avg_lng").cast("double").alias("lng")
    )
    s_cent = cent.select(F.col("zip_code_prefix").alias("seller_zip"), F.col("lat").alias("s_lat"), F.col("lng").alias("s_lng"))
    c_cent = cent.select(F.col("zip_code_prefix").alias("customer_zip"), F.col("lat").alias("c_lat"), F.col("lng").alias("c_lng"))
    rows = (
        items_enriched.select("order_id", "seller_id")
        .join(orders_enriched.select("order_id", "customer_state", F.col("zip_code_prefix").alias("customer_zip")), "order_id")
        .join(seller_zip, "seller_id", "inner")
        .join(s_cent, "seller_zip", "inner")
        .join(c_cent, "customer_zip", "inner")
        .select("customer_state", great_circle_km(F.col("s_lat"), F.col("s_lng"), F.col("c_lat"), F.col("c_lng")).alias("km"))
    )
    return rows.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("item_rows"), F.avg("km").alias("avg_distance_km"), F.max("km").alias("max_distance_km")
    )


def estimated_vs_actual_delivery_monthly(orders: DataFrame) -> DataFrame:
    """Per purchase month: delivered orders, mean promised and actual days, late orders."""
    tuples = (
        orders.where(
            (F.col("order_status") == "delivered")
            & F.col("order_purchase_timestamp").isNotNull()
            & F.col("order_delivered_customer_date").isNotNull()
            & F.col("order_estimated_delivery_date").isNotNull()
        )
        .select(
            "order_id", "order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date"
        )
        .distinct()
    )
    return tuples.groupBy(*_ym("order_purchase_timestamp")).agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.avg(whole_days("order_estimated_delivery_date", "order_purchase_timestamp")).alias("avg_promised_days"),
        F.avg(whole_days("order_delivered_customer_date", "order_purchase_timestamp")).alias("avg_actual_days"),
        F.count_if(F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")).alias(
            "late_orders"
        ),
    )


def seller_daily_sales(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Items, distinct orders and revenue per seller and purchase day."""
    joined = items.where(F.col("seller_id").isNotNull()).join(_purchases(orders), "order_id", "inner")
    return joined.groupBy("seller_id", F.to_date("order_purchase_timestamp").alias("sale_date")).agg(
        F.count(F.lit(1)).alias("item_rows"),
        F.count_distinct("order_id").alias("order_count"),
        F.sum("price").alias("revenue"),
    )


def category_pairs_in_orders(items_enriched: DataFrame) -> DataFrame:
    """Orders holding each unordered pair of different categories.

    Orders are first reduced to their sorted category set and identical sets
    are counted together, so pairs are expanded once per distinct set
    (bounded by the category vocabulary) rather than once per order.
    """
    sets = (
        items_enriched.where(F.col("order_id").isNotNull() & F.col("product_category_en").isNotNull())
        .groupBy("order_id")
        .agg(F.sort_array(F.collect_set("product_category_en")).alias("cats"))
        .where(F.size("cats") >= 2)
        .groupBy("cats")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    firsts = sets.select("cats", "orders", F.explode("cats").alias("category_a"))
    pairs = firsts.select("orders", "category_a", F.explode("cats").alias("category_b")).where(
        F.col("category_a") < F.col("category_b")
    )
    return pairs.groupBy("category_a", "category_b").agg(F.sum("orders").cast("long").alias("order_count"))


def review_response_hours(reviews: DataFrame) -> DataFrame:
    """How fast reviews are answered, per score: rows, mean and longest hours, and answers within a day."""
    answered = reviews.where(
        F.col("review_creation_date").isNotNull() & F.col("review_answer_timestamp").isNotNull()
    ).select("review_score", elapsed_hours("review_answer_timestamp", "review_creation_date").alias("hours"))
    return answered.groupBy("review_score").agg(
        F.count(F.lit(1)).alias("review_rows"),
        F.avg("hours").alias("avg_response_hours"),
        F.max("hours").alias("max_response_hours"),
        F.count_if(F.col("hours") <= 24).alias("answered_within_day"),
    )


def seller_delivery_punctuality(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller: items of delivered orders, items delivered late and the mean delay in whole days.

    Orders are the distinct (order_id, delivered, estimated) tuples with status
    exactly 'delivered' and both times known; each item row joins them.
    """
    delivered = (
        orders.where(
            (F.col("order_status") == "delivered")
            & F.col("order_delivered_customer_date").isNotNull()
            & F.col("order_estimated_delivery_date").isNotNull()
        )
        .select("order_id", "order_delivered_customer_date", "order_estimated_delivery_date")
        .distinct()
    )
    joined = items.where(F.col("seller_id").isNotNull()).select("seller_id", "order_id").join(delivered, "order_id")
    return joined.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("delivered_items"),
        F.count_if(F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")).alias("late_items"),
        F.avg(whole_days("order_delivered_customer_date", "order_estimated_delivery_date")).alias("avg_delay_days"),
    )


def category_review_scores(items_enriched: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per category (English where translated): reviewed item rows, mean score and share of low scores.

    Each item row joins every review row of its order, so an order's review
    counts once per item, as in the sales fact.
    """
    scored = items_enriched.select("order_id", "product_category_en").join(
        reviews.select("order_id", "review_score"), "order_id", "inner"
    )
    return scored.groupBy(F.col("product_category_en").alias("category")).agg(
        F.count(F.lit(1)).alias("reviewed_items"),
        F.avg("review_score").cast("double").alias("avg_score"),
        (F.count_if(F.col("review_score") <= 2) / F.count(F.lit(1))).cast("double").alias("low_share"),
    )


# SQL over the source tables stating the same results (cleaned and curated tables as CTEs).
def _sql(body: str) -> str:
    from marketlake.operators.curated import curated_sql

    return curated_sql(body)


_DAYS_SQL = "CAST(trunc(epoch({end} - {start}) / 86400) AS INTEGER)"
_JOINED_SQL = "order_items_enriched i JOIN orders_enriched o ON i.order_id = o.order_id"

SELLER_SCORECARD_SQL = _sql("""
, vol AS (SELECT seller_id, count(*) AS item_rows, count(DISTINCT order_id) AS order_count,
                 sum(price) AS revenue, sum(freight_value) AS freight_total
          FROM c_order_items WHERE seller_id IS NOT NULL GROUP BY seller_id),
flags AS (SELECT order_id,
                 max(CASE WHEN order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL THEN 1 ELSE 0 END) AS d,
                 max(CASE WHEN order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
                          AND order_delivered_customer_date <= order_estimated_delivery_date THEN 1 ELSE 0 END) AS ot
          FROM c_orders GROUP BY order_id),
rv AS (SELECT order_id, sum(review_score) AS s, count(review_score) AS n FROM c_order_reviews
       WHERE order_id IS NOT NULL GROUP BY order_id),
per AS (SELECT p.seller_id, coalesce(sum(f.d), 0) AS delivered_orders, coalesce(sum(f.ot), 0) AS on_time_orders,
               CAST(sum(rv.s) AS DOUBLE) / sum(rv.n) AS avg_review_score
        FROM (SELECT DISTINCT seller_id, order_id FROM c_order_items WHERE seller_id IS NOT NULL) p
        LEFT JOIN flags f ON p.order_id = f.order_id LEFT JOIN rv ON p.order_id = rv.order_id
        GROUP BY p.seller_id)
SELECT v.seller_id, CAST(v.item_rows AS BIGINT) AS item_rows, CAST(v.order_count AS BIGINT) AS order_count,
       CAST(v.revenue AS DECIMAL(28,2)) AS revenue, CAST(v.freight_total AS DECIMAL(28,2)) AS freight_total,
       CAST(per.delivered_orders AS BIGINT) AS delivered_orders, CAST(per.on_time_orders AS BIGINT) AS on_time_orders,
       per.avg_review_score
FROM vol v JOIN per ON v.seller_id = per.seller_id
""")

CATEGORY_MONTHLY_REVENUE_SQL = _sql(f"""
SELECT CAST(year(o.order_purchase_timestamp) AS INTEGER) AS year,
       CAST(month(o.order_purchase_timestamp) AS INTEGER) AS month,
       i.product_category_en AS category, CAST(count(*) AS BIGINT) AS item_rows,
       CAST(sum(i.price) AS DECIMAL(28,2)) AS revenue
FROM {_JOINED_SQL} WHERE o.order_purchase_timestamp IS NOT NULL GROUP BY 1, 2, 3
""")

STATE_MONTHLY_REVENUE_SQL = _sql(f"""
SELECT CAST(year(o.order_purchase_timestamp) AS INTEGER) AS year,
       CAST(month(o.order_purchase_timestamp) AS INTEGER) AS month, o.customer_state,
       CAST(count(DISTINCT o.order_id) AS BIGINT) AS order_count,
       CAST(count(DISTINCT o.customer_unique_id) AS BIGINT) AS buyer_count,
       CAST(sum(i.price) AS DECIMAL(28,2)) AS revenue
FROM {_JOINED_SQL} WHERE o.order_purchase_timestamp IS NOT NULL GROUP BY 1, 2, 3
""")

PAYMENT_TYPE_MIX_MONTHLY_SQL = _sql("""
SELECT CAST(year(o.order_purchase_timestamp) AS INTEGER) AS year,
       CAST(month(o.order_purchase_timestamp) AS INTEGER) AS month, p.payment_type,
       CAST(count(*) AS BIGINT) AS payment_rows, CAST(count(DISTINCT p.order_id) AS BIGINT) AS order_count,
       CAST(sum(p.payment_value) AS DECIMAL(28,2)) AS value_total
FROM c_order_payments p
JOIN (SELECT DISTINCT order_id, order_purchase_timestamp FROM c_orders
      WHERE order_purchase_timestamp IS NOT NULL) o ON p.order_id = o.order_id
GROUP BY 1, 2, 3
""")

INSTALLMENT_DISTRIBUTION_SQL = _sql("""
SELECT payment_type, payment_installments, CAST(count(*) AS BIGINT) AS payment_rows,
       CAST(sum(payment_value) AS DECIMAL(28,2)) AS value_total,
       CAST(round(sum(payment_value) / count(*), 6) AS DECIMAL(32,6)) AS avg_value
FROM c_order_payments GROUP BY 1, 2
""")

DELIVERY_DELAY_BY_STATE_SQL = _sql(f"""
, t AS (SELECT DISTINCT o.order_id, c.customer_state, o.order_purchase_timestamp AS p,
               o.order_delivered_customer_date AS d, o.order_estimated_delivery_date AS e
        FROM c_orders o JOIN c_customers c ON o.customer_id = c.customer_id
        WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL)
SELECT customer_state, CAST(count(*) AS BIGINT) AS delivered_orders,
       CAST(count(*) FILTER (WHERE d <= e) AS BIGINT) AS on_time_orders,
       avg({_DAYS_SQL.format(end='d', start='p')}) AS avg_delivery_days,
       avg({_DAYS_SQL.format(end='d', start='e')}) AS avg_delay_days
FROM t GROUP BY 1
""")

SELLER_CUSTOMER_STATE_FLOWS_SQL = _sql(f"""
SELECT i.seller_state, o.customer_state, CAST(count(*) AS BIGINT) AS item_rows,
       CAST(sum(i.price) AS DECIMAL(28,2)) AS revenue, CAST(sum(i.freight_value) AS DECIMAL(28,2)) AS freight_total,
       CAST(round(sum(i.freight_value) / count(i.freight_value), 6) AS DECIMAL(32,6)) AS avg_freight
FROM {_JOINED_SQL} GROUP BY 1, 2
""")

FREIGHT_SHARE_BY_CATEGORY_SQL = _sql("""
SELECT product_category_en AS category, CAST(count(*) AS BIGINT) AS item_rows,
       CAST(sum(price) AS DECIMAL(28,2)) AS price_total, CAST(sum(freight_value) AS DECIMAL(28,2)) AS freight_total,
       CASE WHEN sum(price) + sum(freight_value) <> 0
            THEN CAST(sum(freight_value) AS DOUBLE) / CAST(sum(price) + sum(freight_value) AS DOUBLE) END AS freight_share
FROM order_items_enriched WHERE price IS NOT NULL AND freight_value IS NOT NULL GROUP BY 1
""")

REVIEW_SCORE_BY_DELAY_SQL = _sql(f"""
, t AS (SELECT DISTINCT order_id, order_delivered_customer_date AS d, order_estimated_delivery_date AS e
        FROM c_orders WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
          AND order_estimated_delivery_date IS NOT NULL)
SELECT {_DAYS_SQL.format(end='t.d', start='t.e')} AS delay_days, CAST(count(*) AS BIGINT) AS review_rows,
       avg(r.review_score) AS avg_score, CAST(count(*) FILTER (WHERE r.review_score <= 2) AS BIGINT) AS low_scores
FROM t JOIN c_order_reviews r ON t.order_id = r.order_id GROUP BY 1
""")

_PERSON_SPEND_SQL = """
SELECT customer_unique_id, sum(total_amount) AS spend
FROM (SELECT DISTINCT customer_unique_id, order_id, total_amount FROM orders_enriched
      WHERE customer_unique_id IS NOT NULL) GROUP BY 1
"""

REPEAT_CUSTOMERS_SQL = _sql(f"""
, spend AS ({_PERSON_SPEND_SQL})
SELECT a.customer_unique_id, CAST(a.order_count AS BIGINT) AS order_count,
       CAST(a.customer_id_count AS BIGINT) AS customer_id_count, CAST(s.spend AS DECIMAL(38,2)) AS spend,
       a.first_purchase, a.last_purchase
FROM (SELECT customer_unique_id, count(DISTINCT order_id) AS order_count,
             count(DISTINCT customer_id) AS customer_id_count,
             min(order_purchase_timestamp) AS first_purchase, max(order_purchase_timestamp) AS last_purchase
      FROM orders_enriched WHERE customer_unique_id IS NOT NULL GROUP BY 1) a
JOIN spend s ON a.customer_unique_id = s.customer_unique_id
WHERE a.order_count >= 2
""")

CUSTOMER_COHORT_RETENTION_SQL = _sql("""
, pm AS (SELECT DISTINCT customer_unique_id, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS m
         FROM orders_enriched WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL),
co AS (SELECT customer_unique_id, min(m) AS cohort_month FROM pm GROUP BY 1),
sz AS (SELECT cohort_month, count(*) AS cohort_size FROM co GROUP BY 1)
SELECT co.cohort_month,
       CAST((year(pm.m) - year(co.cohort_month)) * 12 + month(pm.m) - month(co.cohort_month) AS INTEGER) AS month_offset,
       CAST(count(*) AS BIGINT) AS active_buyers, CAST(any_value(sz.cohort_size) AS BIGINT) AS cohort_size
FROM pm JOIN co ON pm.customer_unique_id = co.customer_unique_id JOIN sz ON co.cohort_month = sz.cohort_month
GROUP BY 1, 2
""")

ORDER_STATUS_FUNNEL_SQL = _sql("""
SELECT CAST(year(order_purchase_timestamp) AS INTEGER) AS year, CAST(month(order_purchase_timestamp) AS INTEGER) AS month,
       order_status, CAST(count(DISTINCT order_id) AS BIGINT) AS order_count
FROM c_orders WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1, 2, 3
""")

_PERSON_ORDERS_SQL = """
SELECT customer_unique_id, count(DISTINCT order_id) AS order_count FROM orders_enriched
WHERE customer_unique_id IS NOT NULL GROUP BY 1
"""

TOP_CUSTOMERS_SQL = _sql(f"""
, spend AS ({_PERSON_SPEND_SQL}), po AS ({_PERSON_ORDERS_SQL})
SELECT CAST(row_number() OVER (ORDER BY s.spend DESC, s.customer_unique_id) AS INTEGER) AS rank_no,
       s.customer_unique_id, CAST(s.spend AS DECIMAL(38,2)) AS spend, CAST(po.order_count AS BIGINT) AS order_count
FROM spend s JOIN po ON s.customer_unique_id = po.customer_unique_id
WHERE s.spend IS NOT NULL ORDER BY rank_no LIMIT 100
""")

TOP_PRODUCTS_SQL = _sql("""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_id) AS INTEGER) AS rank_no, product_id, category,
       item_rows, revenue
FROM (SELECT product_id, max(product_category_en) AS category, CAST(count(*) AS BIGINT) AS item_rows,
             CAST(sum(price) AS DECIMAL(28,2)) AS revenue
      FROM order_items_enriched WHERE product_id IS NOT NULL GROUP BY 1) p
WHERE revenue IS NOT NULL ORDER BY rank_no LIMIT 10
""")

SELLER_CUSTOMER_DISTANCE_SQL = _sql("""
, cent AS (SELECT zip_code_prefix, avg(CAST(latitude AS DOUBLE)) AS lat, avg(CAST(longitude AS DOUBLE)) AS lng
           FROM c_geolocation GROUP BY 1),
r AS (SELECT o.customer_state, sc.lat AS slat, sc.lng AS slng, cc.lat AS clat, cc.lng AS clng
      FROM order_items_enriched i JOIN orders_enriched o ON i.order_id = o.order_id
      JOIN c_sellers s ON i.seller_id = s.seller_id
      JOIN cent sc ON s.zip_code_prefix = sc.zip_code_prefix
      JOIN cent cc ON o.zip_code_prefix = cc.zip_code_prefix),
d AS (SELECT customer_state, 2 * 6371.0 * asin(least(1.0, sqrt(
            pow(sin(radians(clat - slat) / 2), 2)
            + cos(radians(slat)) * cos(radians(clat)) * pow(sin(radians(clng - slng) / 2), 2)))) AS km FROM r)
SELECT customer_state, CAST(count(*) AS BIGINT) AS item_rows, avg(km) AS avg_distance_km, max(km) AS max_distance_km
FROM d GROUP BY 1
""")

ESTIMATED_VS_ACTUAL_DELIVERY_MONTHLY_SQL = _sql(f"""
, t AS (SELECT DISTINCT order_id, order_purchase_timestamp AS p, order_delivered_customer_date AS d,
               order_estimated_delivery_date AS e
        FROM c_orders WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL
          AND order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL)
SELECT CAST(year(p) AS INTEGER) AS year, CAST(month(p) AS INTEGER) AS month, CAST(count(*) AS BIGINT) AS delivered_orders,
       avg({_DAYS_SQL.format(end='e', start='p')}) AS avg_promised_days,
       avg({_DAYS_SQL.format(end='d', start='p')}) AS avg_actual_days,
       CAST(count(*) FILTER (WHERE d > e) AS BIGINT) AS late_orders
FROM t GROUP BY 1, 2
""")

SELLER_DAILY_SALES_SQL = _sql("""
SELECT i.seller_id, CAST(o.order_purchase_timestamp AS DATE) AS sale_date, CAST(count(*) AS BIGINT) AS item_rows,
       CAST(count(DISTINCT i.order_id) AS BIGINT) AS order_count, CAST(sum(i.price) AS DECIMAL(28,2)) AS revenue
FROM c_order_items i
JOIN (SELECT DISTINCT order_id, order_purchase_timestamp FROM c_orders
      WHERE order_purchase_timestamp IS NOT NULL) o ON i.order_id = o.order_id
WHERE i.seller_id IS NOT NULL GROUP BY 1, 2
""")

CATEGORY_PAIRS_IN_ORDERS_SQL = _sql("""
, oc AS (SELECT DISTINCT order_id, product_category_en AS c FROM order_items_enriched
         WHERE order_id IS NOT NULL AND product_category_en IS NOT NULL)
SELECT a.c AS category_a, b.c AS category_b, CAST(count(*) AS BIGINT) AS order_count
FROM oc a JOIN oc b ON a.order_id = b.order_id AND a.c < b.c GROUP BY 1, 2
""")

REVIEW_RESPONSE_HOURS_SQL = _sql("""
, h AS (SELECT review_score, epoch(review_answer_timestamp - review_creation_date) / 3600.0 AS hours
        FROM c_order_reviews WHERE review_creation_date IS NOT NULL AND review_answer_timestamp IS NOT NULL)
SELECT review_score, CAST(count(*) AS BIGINT) AS review_rows, avg(hours) AS avg_response_hours,
       max(hours) AS max_response_hours, CAST(count(*) FILTER (WHERE hours <= 24) AS BIGINT) AS answered_within_day
FROM h GROUP BY 1
""")

SELLER_DELIVERY_PUNCTUALITY_SQL = _sql(f"""
, d AS (SELECT DISTINCT order_id, order_delivered_customer_date AS dl, order_estimated_delivery_date AS es
        FROM c_orders WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
          AND order_estimated_delivery_date IS NOT NULL)
SELECT i.seller_id, CAST(count(*) AS BIGINT) AS delivered_items,
       CAST(count(*) FILTER (WHERE d.dl > d.es) AS BIGINT) AS late_items,
       avg({_DAYS_SQL.format(end='d.dl', start='d.es')}) AS avg_delay_days
FROM c_order_items i JOIN d ON i.order_id = d.order_id WHERE i.seller_id IS NOT NULL GROUP BY 1
""")

CATEGORY_REVIEW_SCORES_SQL = _sql("""
SELECT i.product_category_en AS category, CAST(count(*) AS BIGINT) AS reviewed_items,
       avg(r.review_score) AS avg_score,
       CAST(count(*) FILTER (WHERE r.review_score <= 2) AS DOUBLE) / count(*) AS low_share
FROM order_items_enriched i JOIN c_order_reviews r ON i.order_id = r.order_id GROUP BY 1
""")
