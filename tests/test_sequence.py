"""Neighbours in an order against a plain window, buyers' scores and forecasts on made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlake.operators import buyers, learning, wording
from marketlake.operators.sequence import next_in_order, rows_after
from marketlake.plans import jobs


def test_next_row_equals_a_plain_window(spark):
    rows = spark.range(3000).select(
        F.when(F.col("id") % 3 > 0, F.hash("id") % 40).alias("key"), F.when(F.col("id") % 50 > 0, F.abs(F.hash(F.col("id") + 7)) % 900).alias("at"), "id"
    )
    order = F.struct("at", "id")
    found = next_in_order(rows, "key", order, F.floor(F.col("at") / 30), "next")
    plain = rows.withColumn("next", F.lead(order).over(Window.partitionBy("key").orderBy("at", "id")))
    assert found.exceptAll(plain).count() == 0 and plain.exceptAll(found).count() == 0


def test_later_rows_equal_a_plain_window(spark):
    """One key has most rows; some have no time."""
    rows = spark.range(3000).select(F.when(F.col("id") % 3 > 0, F.lit(1)).otherwise(F.hash("id") % 9).alias("key"), F.when(F.col("id") % 50 > 0, F.abs(F.hash(F.col("id") + 7)) % 900).alias("at"), "id", (F.col("id") % 4).alias("copies"))
    order = F.struct("at", "id")
    found = rows_after(rows, "key", order, F.floor(F.col("at") / 30), "copies", "later")
    earlier = Window.partitionBy("key").orderBy(F.desc(order)).rowsBetween(Window.unboundedPreceding, -1)
    plain = rows.withColumn("later", F.coalesce(F.sum("copies").over(earlier), F.lit(0)))
    assert found.exceptAll(plain).count() == 0 and plain.exceptAll(found).count() == 0


def test_scores_of_few_persons(spark):
    day = lambda n: dt.datetime(2024, 1, n, 23)
    rows = [("a", "1", day(1), D("5.00")), ("a", "1", day(1), D("5.00")), ("a", "2", day(3), None), ("b", "3", day(9), None), (None, "4", day(20), D("1.00")), ("c", "5", None, D("1.00"))]
    schema = "customer_unique_id string, order_id string, order_purchase_timestamp timestamp_ntz, total_amount decimal(28,2)"
    found = buyers.customer_rfm_scores(spark.createDataFrame(rows, schema))
    assert sorted(map(tuple, found.collect())) == [("a", 6, 2, D("5.00"), 1, 3, 3), ("b", 0, 1, D("0.00"), 3, 1, 1)]
    assert buyers.customer_rfm_scores(spark.createDataFrame([], schema)).count() == 0


def test_no_comments_give_no_words(spark):
    rows = spark.createDataFrame([("r", 1, "!?"), ("s", 5, None)], "review_id string, review_score smallint, review_comment_message string")
    assert wording.review_complaint_words(rows).count() == 0


def test_spellings_of_a_city(spark):
    rows = [("SP", "SAO  X")] * 2 + [("SP", "são x"), ("SP", "são x"), ("SP", "Sao-X"), ("RJ", "são x"), (None, "y"), ("SP", None)]
    found = wording.city_spelling_map(spark.createDataFrame(rows, "state string, city string"))
    assert {tuple(r) for r in found.collect()} == {("SP", "SAO  X", "SAO  X", 2), ("SP", "são x", "SAO  X", 2), ("SP", "Sao-X", "Sao-X", 1), ("RJ", "são x", "são x", 1)}


def test_forecast_beats_the_year_before_and_sees_no_later_month(spark, sf001):
    monthly = jobs.category_monthly_revenue(spark, sf001).withColumn("revenue", F.col("revenue").cast("double")).cache()
    forecast = learning.category_revenue_forecast(monthly)
    found = {(r.category, r.year, r.month): r.forecast_revenue for r in forecast.collect()}
    actual = {(r.category, r.year, r.month): r.revenue or 0 for r in monthly.collect()}
    assert {k[1:] for k in found} == {(2024, m) for m in range(3, 9)} and min(found.values()) >= 0
    error = lambda guess: sum(abs(guess(*k) - actual.get(k, 0)) for k in found)
    assert error(lambda c, y, m: found[c, y, m]) <= error(lambda c, y, m: actual.get((c, y - 1, m), 0))
    known = monthly.where("year * 12 + month <= 2024 * 12 + 2")
    assert {(r.category, r.year, r.month): r.forecast_revenue for r in learning.category_revenue_forecast(known).collect()} == found
