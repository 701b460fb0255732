"""Edge cases on small rows built here; every name, address and id below is made up for the test."""

from __future__ import annotations

import datetime as dt
import re
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlake.functions import columns as C
from marketlake.operators import analytics, cleaning, history, keys, reports, star
from marketlake.operators.raw import land, raw_envelope, unpack_payload
from marketlake.operators.regional import regional_monthly_revenue
from marketlake.plans import jobs
from marketlake.sources.tables import SOURCE_SCHEMAS

T0 = dt.datetime(2021, 1, 1, 0, 0, 0)


def test_whole_days_truncate_toward_zero(spark):
    df = spark.createDataFrame(
        [("2021-01-02 02:00:00", "2021-01-01 00:00:00"), ("2021-01-01 00:00:00", "2021-01-02 02:00:00"),
         ("2021-01-01 00:00:00", "2021-01-01 12:00:00"), (None, "2021-01-01 00:00:00")],
        "e string, s string",
    ).select(F.col("e").cast("timestamp_ntz").alias("e"), F.col("s").cast("timestamp_ntz").alias("s"))
    assert [r[0] for r in df.select(C.whole_days("e", "s")).collect()] == [1, -1, 0, None]


def test_hours_ignore_the_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        df = spark.createDataFrame([("2017-10-15 00:30:00", "2017-10-14 12:00:00")], "e string, s string").select(
            C.elapsed_hours(F.col("e").cast("timestamp_ntz"), F.col("s").cast("timestamp_ntz"))
        )
        assert df.first()[0] == 12.5
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_on_time_is_never_null(spark):
    df = spark.createDataFrame(
        [("2021-01-10 00:00:00", "2021-01-10 00:00:00"), ("2021-01-10 12:00:00", "2021-01-10 00:00:00"),
         (None, "2021-01-10 00:00:00")],
        "a string, d string",
    ).select(F.col("a").cast("timestamp_ntz").alias("a"), F.col("d").cast("timestamp_ntz").alias("d"))
    out = df.select(C.on_time("a", "d"), C.whole_days("a", "d")).collect()
    assert [tuple(r) for r in out] == [(True, 0), (False, 0), (False, None)]


def test_calendar_iso_week_with_calendar_year(spark):
    oe = spark.createDataFrame([(dt.datetime(2021, 1, 3, 15, 0),), (dt.datetime(2021, 1, 4, 1, 0),)],
                               "order_purchase_timestamp timestamp_ntz")
    rows = star.dim_date(oe).orderBy("date_id").collect()
    assert [(r.date_id, r.year, r.week, r.is_weekend, r.day_name, r.month_name) for r in rows] == [
        (1, 2021, 53, True, "Sunday   ", "January  "),
        (2, 2021, 1, False, "Monday   ", "January  "),
    ]


def _landed(spark, name, rows):
    df = spark.createDataFrame(rows, SOURCE_SCHEMAS[name])
    return land(df)


def test_whole_counts_accept_40_point_0_and_reject_fractions(spark):
    ok = _landed(spark, "products", [("p1", " cat ", 40.0, None, 1.0, 0.0, 1.0, 2.0, 3.0)])
    row = cleaning.clean_products(ok).first()
    assert (row.product_category_name, row.product_name_length, row.product_description_length,
            row.product_weight_g) == ("cat", 40, None, Decimal("0.00"))
    bad = _landed(spark, "products", [("p2", "cat", 40.5, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0)])
    with pytest.raises(Exception, match="not whole"):
        cleaning.clean_products(bad).collect()


def test_corrupt_payload_fails_instead_of_becoming_null(spark):
    raw = spark.createDataFrame(
        [(1, T0, "orders", '{"order_id": "o1", "customer_id": "c1"'), ], "raw_id long, ingestion_timestamp timestamp_ntz, source_table string, payload string"
    )
    with pytest.raises(Exception):
        cleaning.clean_orders(unpack_payload(raw, SOURCE_SCHEMAS["orders"])).collect()


def test_bad_timestamp_text_fails(spark):
    bad = _landed(spark, "orders", [("o1", "c1", "delivered", "not a time", None, None, None, "2021-01-01 00:00:00")])
    with pytest.raises(Exception, match="cannot cast"):
        cleaning.clean_orders(bad).collect()


def test_only_positive_payments_of_known_orders_stay(spark):
    rows = [("o1", 1, "card", 1, 12.75), ("o1", 2, "card", 1, 0.0), ("o1", 3, "card", 1, -1.0),
            ("o1", 4, "card", 1, None), (None, 1, "card", 1, 5.0)]
    out = cleaning.clean_order_payments(_landed(spark, "order_payments", rows)).collect()
    assert [(r.payment_sequential, r.payment_value) for r in out] == [(1, Decimal("12.75"))]


def test_raw_envelope_keeps_nulls_and_round_trips(spark):
    src = spark.createDataFrame(
        [("c1", "u1", 1037, "  são x ", None), ("c1", "u1", 1037, "  são x ", None)], SOURCE_SCHEMAS["customers"]
    )
    raw = raw_envelope(src, "customers", "2025-01-01 00:00:00")
    assert sorted(r.raw_id for r in raw.collect()) == [1, 2]
    assert '"customer_state":null' in raw.first().payload
    back = unpack_payload(raw, SOURCE_SCHEMAS["customers"]).drop("ingestion_timestamp")
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0
    clean = cleaning.clean_customers(unpack_payload(raw, SOURCE_SCHEMAS["customers"])).first()
    assert (clean.customer_city, clean.zip_code_prefix, clean.customer_state) == ("são x", "1037", None)


def test_customer_id_with_two_cities_fails_the_dimension(spark):
    oe = spark.createDataFrame(
        [("c1", "A", "SP", "1000"), ("c1", "B", "SP", "1000"), ("c2", "C", None, None)],
        "customer_id string, customer_city string, customer_state string, zip_code_prefix string",
    )
    with pytest.raises(Exception, match="several attribute sets"):
        star.dim_customer(oe).collect()
    ok = star.dim_customer(oe.where(F.col("customer_city") != "B")).orderBy("customer_id").collect()
    assert sorted(r.customer_sk for r in ok) == [1, 2]


def test_dense_ids_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") % 1700).cast("string").alias("k"), (F.col("id") % 7).alias("v"))
    a = keys.bucket_ids(df.repartition(3), "sid", ["k", "v"]).collect()
    b = keys.bucket_ids(df.repartition(11), "sid", ["k", "v"], bits=3).collect()
    assert sorted(r.sid for r in a) == list(range(1, 5001))
    assert sorted((r.k, r.v, r.sid) for r in a) == sorted((r.k, r.v, r.sid) for r in b)


def test_top_k_puts_null_first_and_breaks_ties_by_name(spark):
    lines = spark.createDataFrame(
        [(c, Decimal(p) if p is not None else None) for c, p in
         [("nulls", None), ("ten", "10.00"), ("thirty", "30.00"), ("twenty_b", "20.00"), ("twenty_a", "20.00")] + [(f"z{j}", "1.00") for j in range(8)]],
        "category string, price decimal(18,2)",
    )
    rows = [tuple(r) for r in reports.top_categories(lines, k=4).collect()]
    assert rows == [("nulls", None), ("thirty", Decimal("30.00")), ("twenty_a", Decimal("20.00")),
                    ("twenty_b", Decimal("20.00"))]


def test_scd2_moves_close_and_open_versions(spark):
    """One customer moves three times in a batch, one comes back to an earlier address, one is new, one stays."""
    row = lambda i, street, start, end: (i, f"Buyer {i}", street, "Harbour", "HB", start, end, end is None)
    day = lambda month, n, hour=0: dt.datetime(2030, month, n, hour)
    dim = spark.createDataFrame(
        [row(51, "Quay 1", day(1, 7), None), row(52, "Mill 4", day(1, 2), day(2, 20)), row(52, "Mill 5", day(2, 20), None), row(53, "Lane 9", day(3, 3), None)],
        "customer_id long, full_name string, address string, city string, state string, valid_from timestamp_ntz, "
        "valid_to timestamp_ntz, is_current boolean",
    )
    moved = [(51, "Quay 2", day(5, 5)), (51, "Quay 4", day(7, 1)), (51, "Quay 3", day(5, 5, 6)), (52, "Mill 4", day(6, 11)), (54, "Dock 7", day(6, 30)), (54, "Dock 7", day(6, 30))]
    moves = spark.createDataFrame(
        [(i, f"Buyer {i}", street, "Harbour", "HB", at) for i, street, at in moved],
        "customer_id long, full_name string, address string, city string, state string, changed_at timestamp_ntz",
    )
    found = history.scd2_apply(dim, moves)
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, [
        row(51, "Quay 1", day(1, 7), day(5, 5)), row(51, "Quay 2", day(5, 5), day(5, 5, 6)), row(51, "Quay 3", day(5, 5, 6), day(7, 1)), row(51, "Quay 4", day(7, 1), None),
        row(52, "Mill 4", day(1, 2), day(2, 20)), row(52, "Mill 5", day(2, 20), day(6, 11)), row(52, "Mill 4", day(6, 11), None),
        row(53, "Lane 9", day(3, 3), None), row(54, "Dock 7", day(6, 30), None)]))
    assert history.version_problems(found).count() == 0


LOG = "order_id long, customer_id long, order_status string, order_date timestamp_ntz, updated_at timestamp_ntz"


def test_newest_state_of_a_small_log(spark):
    d = dt.datetime
    log = spark.createDataFrame(
        [(1, 10, "pending", d(2024, 1, 10, 8), d(2024, 1, 10, 8)), (2, 20, "pending", d(2024, 1, 11, 9), d(2024, 1, 11, 9)),
         (3, 30, "confirmed", d(2024, 1, 12, 10), d(2024, 1, 12, 10)),
         (1, 10, "confirmed", d(2024, 1, 10, 8), d(2024, 1, 13, 14)),
         (2, 20, "deleted", d(2024, 1, 11, 9), d(2024, 1, 14, 11))],
        LOG,
    )
    out = sorted((r.order_id, r.customer_id, r.order_status, r.updated_at) for r in history.order_latest_state(log).collect())
    assert out == [(1, 10, "confirmed", d(2024, 1, 13, 14)), (3, 30, "confirmed", d(2024, 1, 12, 10))]


def test_overlapping_and_backward_versions_of_a_customer(spark):
    """Made-up versions that overlap, end before they start, or lie after all orders."""
    d = dt.datetime
    log = spark.createDataFrame([(1, 7, "pending", d(2030, 3, 31, 23), None), (2, 7, "pending", d(2030, 5, 1), None), (3, 8, "pending", d(2030, 5, 1), None), (4, None, "pending", d(2030, 5, 1), None)], LOG)
    rows = [(7, "early", d(2029, 1, 1), d(2030, 4, 1)), (7, "both", d(2030, 3, 31), None), (7, "back", d(2030, 5, 1), d(2030, 2, 1)), (8, "late", d(2031, 1, 1), None)]
    versions = spark.createDataFrame([(i, name, "c", "s", a, b) for i, name, a, b in rows], "customer_id long, full_name string, city string, state string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    found = history.order_customer_as_of(log, versions).collect()
    assert sorted((r.order_id, str(r.full_name)) for r in found) == [(1, "both"), (1, "early"), (2, "both"), (3, "None")]
    assert history.order_customer_as_of(log.limit(0), versions).count() == 0


def test_cdc_revival_null_status_and_case(spark):
    d = dt.datetime
    log = spark.createDataFrame(
        [(1, 1, "deleted", d(2024, 1, 1), d(2024, 1, 2)), (1, 1, "shipped", d(2024, 1, 1), d(2024, 1, 3)),
         (2, 2, "pending", d(2024, 1, 1), d(2024, 1, 2)), (2, 2, None, d(2024, 1, 1), d(2024, 1, 3)),
         (3, 3, "DELETED", d(2024, 1, 1), d(2024, 1, 2)), (4, 4, "deleted", d(2024, 1, 1), d(2024, 1, 5)),
         (4, 4, "pending", d(2024, 1, 1), None)],
        LOG,
    )
    out = sorted((r.order_id, r.order_status) for r in history.order_latest_state(log).collect())
    assert out == [(1, "shipped"), (3, "DELETED")]


def test_snapshot_merge_is_idempotent_and_keeps_tombstones(spark):
    d = dt.datetime
    old = spark.createDataFrame([(1, 1, "pending", d(2023, 1, 1), d(2023, 1, 1)), (2, 2, "deleted", d(2023, 1, 1), d(2023, 2, 1))], LOG)
    batch = spark.createDataFrame([(2, 2, "pending", d(2023, 1, 1), None), (1, 1, "shipped", d(2023, 1, 1), d(2024, 1, 5))], LOG)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/orders"
    jobs.merge_order_snapshot(path, old)
    for _ in range(2):
        jobs.merge_order_snapshot(path, batch)
        assert [(r.order_id, r.order_status) for r in jobs.order_snapshot(spark, path).collect()] == [(1, "shipped")]
    jobs.compact_order_snapshot(spark, path, f"{path}-compact")
    assert spark.read.parquet(f"{path}-compact").count() == 2
    assert jobs.order_snapshot(spark, f"{path}-compact").exceptAll(jobs.order_snapshot(spark, path)).isEmpty()


def test_regional_revenue_of_a_small_calendar(spark):
    """A month over the turn of a year, a region without a name, a refund, and a sale on a day that the calendar lacks."""
    days = [dt.date(2029, 12, 30), dt.date(2029, 12, 31), dt.date(2030, 1, 1)]
    cal = spark.createDataFrame([(d, d.year, d.month) for d in days], "full_date date, year int, month int")
    sales = spark.createDataFrame(
        [(days[0], Decimal("12.50"), "hills"), (days[1], Decimal("-2.25"), "hills"), (days[2], Decimal("7.00"), "hills"),
         (days[2], Decimal("3.10"), None), (days[2], Decimal("0.40"), None), (dt.date(2030, 1, 2), Decimal("99.00"), "coast")],
        "sale_date date, revenue decimal(10,2), region string",
    )
    out = [tuple(r) for r in regional_monthly_revenue(sales, cal).collect()]
    assert out == [(2029, 12, "hills", Decimal("10.25")), (2030, 1, "hills", Decimal("7.00")), (2030, 1, None, Decimal("3.50"))]


def test_reviews_multiply_fact_rows(spark):
    # Items priced 10 and 20 with reviews scored 1 and 5 (a 6 is rejected by the cleaner): 4 rows, revenue 60.
    items = spark.createDataFrame(
        [("o1", 1, "p1", "s1", Decimal("10.00")), ("o1", 2, "p1", "s1", Decimal("20.00"))],
        "order_id string, order_item_id int, product_id string, seller_id string, price decimal(18,2)",
    ).withColumn("freight_value", F.lit(Decimal("5.00")).cast("decimal(18,2)")).withColumn(
        "total_item_amount", (F.col("price") + F.col("freight_value"))
    )
    orders = spark.createDataFrame(
        [("o1", "c1", dt.datetime(2021, 5, 1, 10), Decimal("40.00"), None, None, "canceled")],
        "order_id string, customer_id string, order_purchase_timestamp timestamp_ntz, total_amount decimal(28,2), "
        "delivery_days int, delivery_delay_days int, order_status string",
    )
    reviews = spark.createDataFrame([("o1", 1), ("o1", 5)], "order_id string, review_score smallint")
    dates = star.dim_date(orders)
    custs = spark.createDataFrame([(1, "c1")], "customer_sk long, customer_id string")
    prods = spark.createDataFrame([(1, "p1")], "product_sk long, product_id string")
    sells = spark.createDataFrame([(1, "s1")], "seller_sk long, seller_id string")
    fact = star.fact_sales(items, orders, dates, custs, prods, sells, reviews)
    assert fact.count() == 4 and sorted(r.sale_id for r in fact.collect()) == [1, 2, 3, 4]
    lines = reports.published_lines(fact, dates, custs.withColumn("customer_state", F.lit("SP")), prods.withColumn("product_category_en", F.lit("toys")))
    assert reports.monthly_revenue(lines).first().revenue == Decimal("60.00")
    both = {name: [tuple(r) for r in found.collect()] for name, found in reports.all_reports(lines).items()}
    assert both == {name: [tuple(r) for r in getattr(reports, name)(lines).collect()] for name in both}
    assert both["top_states"] == [("SP", Decimal("60.00"))] and both["review_distribution"] == [(1, 2), (5, 2)]


def test_reports_read_each_source_once(spark, sf0001):
    plan = jobs.review_distribution(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    scans = [re.sub(r"#\w+", "", columns) for columns in re.findall(r"Relation \[([^\]]*)\]", plan)]
    assert len(scans) == len(set(scans)) == 7


def test_category_pairs_match_a_brute_force_count(spark):
    rows = [("o1", "a"), ("o1", "b"), ("o1", "c"), ("o1", "a"), ("o2", "a"), ("o2", "b"), ("o3", "c"), ("o4", None),
            ("o4", "b"), ("o4", "c"), (None, "a"), ("o5", "b"), ("o5", "a")]
    items = spark.createDataFrame(rows, "order_id string, product_category_en string")
    got = {(r.category_a, r.category_b): r.order_count for r in analytics.category_pairs_in_orders(items).collect()}
    sets = {}
    for o, c in rows:
        if o is not None and c is not None:
            sets.setdefault(o, set()).add(c)
    want = {}
    for cats in sets.values():
        for a in cats:
            for b in cats:
                if a < b:
                    want[(a, b)] = want.get((a, b), 0) + 1
    assert got == want


def test_quarantine_reason_is_the_first_failing_rule(spark):
    src = spark.createDataFrame([(None, 1, "x", 1, -1.0), ("o1", 1, "x", 1, 0.0), ("o2", 1, "x", 1, 3.0)], SOURCE_SCHEMAS["order_payments"])
    from marketlake.operators.quality import rejected_rows

    out = sorted(r.reason for r in rejected_rows(src, "order_payments", "order_payments").collect())
    assert out == ["order_id", "payment_value"]


def test_period_label_strips_padding(spark):
    assert spark.range(1).select(C.period_label(F.lit("May      "), F.lit(2023))).first()[0] == "May 2023"


def test_dense_ids_split_a_large_group_of_copies(spark):
    copies = spark.range(0, 3000).select(F.lit("same").alias("k"), F.lit(1).alias("v"))
    others = spark.range(0, 2000).select(F.col("id").cast("string").alias("k"), F.lit(2).alias("v"))
    df = copies.unionByName(others)
    a = keys.bucket_ids(df.repartition(5), "sid", ["k", "v"], chunk=500).collect()
    b = keys.bucket_ids(df.repartition(2), "sid", ["k", "v"], chunk=500).collect()
    assert sorted(r.sid for r in a) == list(range(1, 5001))
    same = sorted(r.sid for r in a if r.k == "same")
    assert same == list(range(same[0], same[0] + 3000))
    assert sorted((r.k, r.v, r.sid) for r in a) == sorted((r.k, r.v, r.sid) for r in b)
