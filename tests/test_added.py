"""Monthly seller scores, freight rates, revenue reconciliation and product history on made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from marketlake.operators import analytics, history
from marketlake.plans import jobs
from marketlake.plans.pipeline import Tables

ITEMS = "order_id string, product_id string, seller_id string, price decimal(18,2), freight_value decimal(18,2)"


def at(month: int, day: int) -> dt.datetime:
    return dt.datetime(2023, month, day)


def orders(spark):
    return spark.createDataFrame([
        ("o1", "c1", "delivered", at(1, 1), at(1, 9), at(1, 5)), ("o1", "c1", "delivered", at(1, 1), at(1, 9), at(1, 5)),
        ("o2", "c2", "delivered", at(1, 2), at(1, 3), at(1, 5)), ("o3", "c9", "shipped", at(2, 1), None, at(2, 5)), ("o4", "c1", "delivered", None, at(2, 1), at(2, 5)),
    ], "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz")


def items(spark):
    return spark.createDataFrame([
        ("o1", "p1", "s1", D("10.00"), D("4.00")), ("o1", "p1", "s1", D("10.00"), D("4.00")), ("o2", "p2", "s1", D("5.00"), D("3.00")),
        ("o3", "p1", "s2", None, D("1.00")), ("o4", "p1", "s1", D("9.00"), None), ("o2", "p1", None, D("1.00"), D("2.00")),
    ], ITEMS)


def test_seller_monthly_scorecard(spark):
    reviews = spark.createDataFrame([("o1", 5), ("o1", 2), ("o2", 5), ("o4", 1)], "order_id string, review_score smallint")
    found = analytics.seller_monthly_scorecard(items(spark), orders(spark), reviews)
    assert sorted(map(tuple, found.collect())) == [("s1", 2023, 1, 3, D("25.00"), 2, 1, 4.0), ("s2", 2023, 2, 1, None, 0, 0, None)]


def test_freight_per_kg_by_route(spark):
    products = spark.createDataFrame([("p1", D("2000.00")), ("p2", D("0.00"))], "product_id string, product_weight_g decimal(18,2)")
    sellers = spark.createDataFrame([("s1", "SP")], "seller_id string, seller_state string")
    customers = spark.createDataFrame([("c1", "RJ"), ("c2", None)], "customer_id string, customer_state string")
    found = analytics.freight_per_kg_by_route(items(spark), products, sellers, orders(spark), customers)
    assert {tuple(r) for r in found.collect()} == {("SP", "RJ", 2, D("8.00"), 4.0, 2.0), (None, None, 1, D("2.00"), 2.0, 1.0)}


def test_revenue_differences_add_up(spark, sf001):
    found = jobs.fact_revenue_reconciliation(spark, sf001)
    t = Tables(spark, sf001)
    total = lambda df: df.agg(F.sum("price")).first()[0]
    assert found.count() > 0
    assert found.agg(F.sum("difference")).first()[0] == total(t.sales_lines) - total(t.processed("order_items"))


def test_product_history(spark, sf001):
    names = "product_id string, product_category_name string, " + ", ".join(f"{c} decimal(18,2)" for c in history.PRODUCT_VALUES[1:])
    load = lambda *rows: spark.createDataFrame([(i, name, *[size] * 4) for i, name, size in rows], names)
    first, second = load(("a", "x", D("1.00")), ("b", None, None), ("c", "x", D("1.00")), ("d", "x", None)), load(("a", "y", D("1.00")), ("b", None, None), ("d", "x", D("2.00")), ("e", "z", None))
    versions = history.apply_product_load(history.apply_product_load(None, first, at(1, 1)), second, at(2, 1))
    rows = lambda df: [(r.product_id, r.valid_from, r.valid_to, r.is_current) for r in df.collect()]
    one, two = at(1, 1), at(2, 1)
    assert sorted(rows(versions), key=str) == sorted([("a", one, two, False), ("a", two, None, True), ("b", one, None, True), ("c", one, None, True), ("d", one, two, False), ("d", two, None, True), ("e", two, None, True)], key=str)
    assert history.apply_product_load(versions, second, at(3, 1)).exceptAll(versions).count() == 0
    written = jobs.product_scd2_apply(spark, sf001)
    assert written.where("is_current").groupBy("product_id").count().where("count <> 1").count() == 0 and written.where("not is_current").count() > 0
