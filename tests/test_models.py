"""Approximate aggregates, clustering and the review model, checked against exact computations."""

from __future__ import annotations

import math
import re

from pyspark.sql import functions as F

from marketlake.plans import jobs
from marketlake.plans.pipeline import Tables


def test_approx_buyers_within_bounds(spark, sf001):
    approx = {(r.year, r.month): r for r in jobs.approx_monthly_buyers(spark, sf001).collect()}
    oe = Tables(spark, sf001).orders_enriched.where(F.col("order_purchase_timestamp").isNotNull())
    exact = oe.groupBy(F.year("order_purchase_timestamp").alias("y"), F.month("order_purchase_timestamp").alias("m")).agg(
        F.count_distinct("order_id").alias("orders"), F.count_distinct("customer_unique_id").alias("buyers")
    ).collect()
    assert len(exact) == len(approx)
    within5 = 0
    for r in exact:
        a = approx[(r.y, r.m)]
        assert a.order_count == r.orders
        err = abs(a.approx_buyers - r.buyers)
        if r.buyers <= 100:
            assert err <= 2
        assert err <= 0.15 * r.buyers
        within5 += err <= 0.05 * r.buyers
    assert within5 >= 0.95 * len(exact)


def test_buyers_are_not_sketched_per_order(spark, sf001, capsys):
    """A sketch takes some kilobytes, so there is one for each month and task only."""
    jobs.approx_monthly_buyers(spark, sf001).explain("formatted")
    keys = re.findall(r"Keys \[\d+\]: (.*)\nFunctions \[\d+\]: .*approx_count_distinct", capsys.readouterr().out)
    assert keys and not [k for k in keys if "order_id" in k]


def test_delivery_quantiles_within_rank_bounds(spark, sf001):
    t = Tables(spark, sf001)
    got = {r.customer_state: r for r in jobs.approx_delivery_hours_quantiles(spark, sf001).collect()}
    tuples = (
        t.processed("orders")
        .where((F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNotNull())
        .join(t.processed("customers").select("customer_id", "customer_state"), "customer_id")
        .select("order_id", "customer_state", "order_purchase_timestamp", "order_delivered_customer_date")
        .distinct()
        .select(
            "customer_state",
            (
                (F.col("order_delivered_customer_date") - F.col("order_purchase_timestamp")).cast("decimal(20,6)").cast("double")
                / 3600
            ).alias("h"),
        )
        .groupBy("customer_state")
        .agg(F.sort_array(F.collect_list("h")).alias("hs"))
        .collect()
    )
    for r in tuples:
        hs, n = r.hs, len(r.hs)
        g = got[r.customer_state]
        assert g.orders == n
        for q, value in ((0.5, g.p50_hours), (0.9, g.p90_hours)):
            lo = min(max(math.ceil((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert hs[lo - 1] <= value <= hs[hi - 1]


def test_heavy_sellers_rules(spark, sf001):
    items = Tables(spark, sf001).processed("order_items").where(F.col("seller_id").isNotNull())
    n = items.count()
    exact = {r.seller_id: r["count"] for r in items.groupBy("seller_id").count().collect()}
    got = {r.seller_id: r.approx_items for r in jobs.approx_top_sellers(spark, sf001).collect()}
    for seller, c in exact.items():
        if c >= 0.01 * n:
            assert seller in got
        if c < 0.005 * n:
            assert seller not in got
    for seller, a in got.items():
        assert abs(a - exact[seller]) <= 0.001 * n


def test_zip_clusters_are_a_fixed_point(spark, sf001):
    rows = jobs.zip_region_clusters(spark, sf001).collect()
    cents = {r.zip_code_prefix: r for r in jobs.zip_centroids(spark, sf001).collect()}
    centers = {}
    members = {}
    for r in rows:
        centers[r.cluster_id] = (r.center_lat, r.center_lng)
        members.setdefault(r.cluster_id, []).append((float(cents[r.zip_code_prefix].avg_lat), float(cents[r.zip_code_prefix].avg_lng)))
    assert sorted(centers) == list(range(20))
    for cid, pts in members.items():
        mlat = sum(p[0] for p in pts) / len(pts)
        mlng = sum(p[1] for p in pts) / len(pts)
        assert math.isclose(mlat, centers[cid][0], rel_tol=1e-6) and math.isclose(mlng, centers[cid][1], rel_tol=1e-6)
    for r in rows:
        p = (float(cents[r.zip_code_prefix].avg_lat), float(cents[r.zip_code_prefix].avg_lng))
        own = math.dist(p, centers[r.cluster_id])
        assert all(own <= math.dist(p, c) + 1e-9 for c in centers.values())


def _auc(pairs):
    pos = [p for p, y in pairs if y]
    neg = [p for p, y in pairs if not y]
    wins = 0.0
    for a in pos:
        for b in neg:
            wins += 1.0 if a > b else 0.5 if a == b else 0.0
    return wins / (len(pos) * len(neg))


def test_low_review_model_beats_chance_on_later_orders(spark, sf001):
    scored = jobs.low_review_model(spark, sf001)
    t = Tables(spark, sf001)
    labels = (
        t.processed("order_reviews")
        .where(F.col("order_id").isNotNull())
        .groupBy("review_id", "order_id")
        .agg(F.min("review_score").between(1, 2).alias("low"))
    )
    rows = scored.join(labels, ["review_id", "order_id"]).collect()
    assert scored.count() == len(rows) == scored.select("review_id", "order_id").distinct().count()
    assert all(0.0 <= r.p_low <= 1.0 for r in rows)
    assert _auc([(r.p_low, r.low) for r in rows]) >= 0.58
