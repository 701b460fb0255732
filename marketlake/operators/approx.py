"""Approximate distinct counts, quantiles and heavy hitters.

These use Spark's mergeable sketches (HyperLogLog++ for distinct counts and
the Greenwald-Khanna summary behind ``percentile_approx``), which combine
per partition before the shuffle, so memory per group is fixed however
many rows the group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.columns import elapsed_hours


def approx_monthly_buyers(orders_enriched: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact distinct orders and approximate distinct persons per purchase month.

    The two are counted apart: in one aggregate, every order would hold a
    sketch of its own until the orders are counted.
    """
    month = [F.year("order_purchase_timestamp").alias("year"), F.month("order_purchase_timestamp").alias("month")]
    dated = orders_enriched.where(F.col("order_purchase_timestamp").isNotNull())
    orders = dated.select(*month, "order_id").distinct().groupBy("year", "month").agg(F.count("order_id").alias("order_count"))
    buyers = dated.groupBy(*month).agg(F.approx_count_distinct("customer_unique_id", rsd).alias("approx_buyers"))
    return orders.join(buyers, ["year", "month"])


def approx_delivery_hours_quantiles(orders: DataFrame, customers: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact delivered-order count and approximate median and 90th percentile of delivery hours per state."""
    tuples = (
        orders.where(
            (F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNotNull()
        )
        .join(customers.select("customer_id", "customer_state"), "customer_id", "inner")
        .select("order_id", "customer_state", "order_purchase_timestamp", "order_delivered_customer_date")
        .distinct()
        .withColumn("hours", elapsed_hours("order_delivered_customer_date", "order_purchase_timestamp"))
    )
    quantiles = F.percentile_approx("hours", [0.5, 0.9], accuracy)
    return tuples.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("orders"), quantiles.alias("_q")
    ).select("customer_state", "orders", F.col("_q")[0].alias("p50_hours"), F.col("_q")[1].alias("p90_hours"))


def heavy_sellers(items: DataFrame, share: float = 0.01) -> DataFrame:
    """Sellers holding at least ``share`` of all item rows with a seller, with their item counts.

    Counting per seller is a partial aggregate (one row per seller and map
    task), so it is exact at no more cost than a sketch would be.  Only the
    total row count, one number, reaches the driver to set the threshold.
    """
    sold = items.where(F.col("seller_id").isNotNull())
    total = sold.count()
    per_seller = sold.groupBy("seller_id").agg(F.count(F.lit(1)).alias("approx_items"))
    return per_seller.where(F.col("approx_items") >= F.lit(total * share)).select("seller_id", "approx_items")
