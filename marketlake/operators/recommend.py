"""Products to recommend beside another, by the buyers that both have."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.operators.curated import curated_sql


def product_recommendations(items: DataFrame, orders: DataFrame, customers: DataFrame, k: int = 5) -> DataFrame:
    """For each product the k others most similar to it: their common buyers as a share of the buyers of either.

    Ties go to more common buyers, then to the smaller id.  Persons and products
    are reduced to distinct pairs first, and persons with a single product are
    left out before pairs are made, so the work follows what persons bought
    together.  Equal fractions give equal doubles, and different ones differ up
    to tens of millions of buyers.
    """
    placed = orders.select("order_id", "customer_id").join(customers.select("customer_id", "customer_unique_id"), "customer_id")
    sold = items.where(F.col("product_id").isNotNull()).select("order_id", "product_id")
    bought = sold.join(placed, "order_id").select(F.col("customer_unique_id").alias("person"), "product_id").distinct()
    several = bought.groupBy("person").agg(F.count("*").alias("products")).where("products > 1").select("person")
    shared = bought.join(several, "person")
    pairs = shared.withColumnRenamed("product_id", "a").join(shared.withColumnRenamed("product_id", "b"), "person").where("a < b")
    common = pairs.groupBy("a", "b").agg(F.count("*").alias("common_buyers"))
    sizes = bought.groupBy("product_id").agg(F.count("*").alias("buyers"))
    for side in ("a", "b"):
        common = common.join(sizes.select(F.col("product_id").alias(side), F.col("buyers").alias(f"buyers_{side}")), side)
    similarity = F.col("common_buyers") / (F.col("buyers_a") + F.col("buyers_b") - F.col("common_buyers"))
    both = F.array(F.struct(F.col("a").alias("product_id"), F.col("b").alias("recommended_id")), F.struct(F.col("b").alias("product_id"), F.col("a").alias("recommended_id")))
    ways = common.select(F.inline(both), "common_buyers", similarity.alias("similarity"))
    best = Window.partitionBy("product_id").orderBy(F.desc("similarity"), F.desc("common_buyers"), "recommended_id")
    return ways.withColumn("rank_no", F.row_number().over(best)).where(F.col("rank_no") <= k).select("product_id", "rank_no", "recommended_id", "common_buyers", "similarity")


PRODUCT_RECOMMENDATIONS_SQL = curated_sql("""
, bought AS (SELECT DISTINCT c.customer_unique_id AS person, i.product_id AS product FROM c_order_items i
             JOIN c_orders o ON i.order_id = o.order_id JOIN c_customers c ON o.customer_id = c.customer_id
             WHERE i.product_id IS NOT NULL),
sizes AS (SELECT product, count(*) AS buyers FROM bought GROUP BY 1),
common AS (SELECT a.product AS product_id, b.product AS recommended_id, count(*) AS common_buyers
           FROM bought a JOIN bought b ON a.person = b.person AND a.product <> b.product GROUP BY 1, 2),
ranked AS (SELECT c.*, c.common_buyers / (x.buyers + y.buyers - c.common_buyers) AS similarity
           FROM common c JOIN sizes x ON c.product_id = x.product JOIN sizes y ON c.recommended_id = y.product)
SELECT product_id, CAST(row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, common_buyers DESC, recommended_id) AS INTEGER) AS rank_no,
       recommended_id, CAST(common_buyers AS BIGINT) AS common_buyers, similarity
FROM ranked QUALIFY rank_no <= 5
""")
