"""Persons who buy: how recently, how often and for how much, and how long until they return."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.columns import whole_days
from marketlake.operators.cleaning import CLEAN_SQL, with_sql
from marketlake.operators.sequence import fifth_bounds, next_in_order


def customer_rfm_scores(orders_enriched: DataFrame) -> DataFrame:
    """Recency, frequency and spend of every person, each with a score from 1 (worst) to 5.

    A score is 1 plus the full fifths of all persons who do strictly worse, so
    equal values have equal scores.  An order listed with several payment
    totals counts each different total once.
    """
    known = orders_enriched.where(F.col("customer_unique_id").isNotNull() & F.col("order_purchase_timestamp").isNotNull())
    per_order = known.groupBy("customer_unique_id", "order_id").agg(
        F.max(F.to_date("order_purchase_timestamp")).alias("last_day"), F.sum_distinct("total_amount").alias("spend")
    )
    persons = (
        per_order.groupBy("customer_unique_id")
        .agg(
            F.max("last_day").alias("last_day"),
            F.count("order_id").alias("order_count"),
            F.coalesce(F.sum("spend"), F.lit(0)).cast("decimal(38,2)").alias("spend"),
        )
        .checkpoint()
    )
    latest = persons.agg(F.max("last_day")).first()[0]
    measures = {"recency_score": F.unix_date("last_day"), "frequency_score": F.col("order_count"), "monetary_score": F.col("spend")}
    bounds = fifth_bounds(persons, measures)

    def score(name: str) -> Column:
        reached = [F.when(measures[name] >= F.lit(b), 1).otherwise(0) for b in bounds.get(name, []) if b is not None]
        return sum(reached, F.lit(1)).cast("int").alias(name)

    recency = F.date_diff(F.lit(latest).cast("date"), "last_day").alias("recency_days")
    return persons.select("customer_unique_id", recency, "order_count", "spend", *map(score, measures))


def customer_repeat_interval(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Days between a person's consecutive orders, summed up for the state of the later one.

    Percentiles are exact: intervals are counted by their number of days, and
    the counts, bounded by the calendar, are added up in order.
    """
    placed = (
        orders.join(customers.where(F.col("customer_unique_id").isNotNull()), "customer_id")
        .groupBy("customer_unique_id", "order_id")
        .agg(F.min("order_purchase_timestamp").alias("time"), F.min("customer_state").alias("state"))
        .where(F.col("time").isNotNull())
    )
    month = F.trunc(F.to_date("time"), "month")
    followed = next_in_order(placed, "customer_unique_id", F.struct("time", "order_id", "state"), month, "next").where(F.col("next").isNotNull())
    counted = followed.groupBy(F.col("next.state").alias("customer_state"), whole_days("next.time", "time").alias("days")).agg(F.count("*").alias("n"))
    state = Window.partitionBy("customer_state")
    summed = counted.withColumns({"upto": F.sum("n").over(state.orderBy("days")), "total": F.sum("n").over(state)})

    def percentile(p: int) -> Column:
        return F.min(F.when(F.col("upto") * 100 >= F.col("total") * p, F.col("days"))).alias(f"p{p}_days")

    return summed.groupBy("customer_state").agg(
        F.sum("n").alias("interval_count"),
        (F.sum(F.col("days") * F.col("n")).cast("double") / F.sum("n")).alias("mean_days"),
        F.min("days").alias("min_days"),
        *[percentile(p) for p in (25, 50, 75, 90)],
        F.max("days").alias("max_days"),
    )


# SQL stating the same results; the first reads the enriched orders.
CUSTOMER_RFM_SCORES_SQL = """
WITH k AS (SELECT * FROM orders_enriched WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL),
s AS (SELECT customer_unique_id, sum(total_amount) AS spend
      FROM (SELECT DISTINCT customer_unique_id, order_id, total_amount FROM k) GROUP BY 1),
p AS (SELECT customer_unique_id,
             date_diff('day', max(order_purchase_timestamp)::DATE, (SELECT max(order_purchase_timestamp)::DATE FROM k)) AS recency_days,
             count(DISTINCT order_id) AS order_count, coalesce(any_value(spend), 0) AS spend
      FROM k JOIN s USING (customer_unique_id) GROUP BY 1)
SELECT customer_unique_id, recency_days, order_count, spend,
       1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER () AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER () AS monetary_score
FROM p
"""

CUSTOMER_REPEAT_INTERVAL_SQL = with_sql(CLEAN_SQL, """
, o AS (SELECT customer_unique_id, order_id, min(order_purchase_timestamp) AS t, min(customer_state) AS customer_state
        FROM c_orders JOIN c_customers USING (customer_id) GROUP BY 1, 2 HAVING t IS NOT NULL),
g AS (SELECT customer_state, CAST(floor(epoch(t - lag(t) OVER (PARTITION BY customer_unique_id ORDER BY t, order_id)) / 86400) AS INT) AS d FROM o)
SELECT customer_state, count(*) AS interval_count, avg(d) AS mean_days, min(d) AS min_days, quantile_disc(d, 0.25) AS p25_days,
       quantile_disc(d, 0.5) AS p50_days, quantile_disc(d, 0.75) AS p75_days, quantile_disc(d, 0.9) AS p90_days, max(d) AS max_days
FROM g WHERE d IS NOT NULL GROUP BY 1
""")
