"""Change history: the type 2 customer dimension and the order change log.

The change log is append-only; an order's state is its newest row, and a
row whose status is ``deleted`` is a tombstone.  "Newest" is one ordering
everywhere: latest ``updated_at`` (NULL oldest), then greatest status (NULL
lowest), then greatest customer_id (NULL lowest).  Spark orders structs
field by field with NULL lowest, so the newest row is simply the ``max`` of
that struct: an aggregate that combines partially on the map side, so an
order with a huge history never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.operators.sequence import next_in_order, rows_after
from marketlake.settings import timestamp_literal

LOG_COLUMNS = ("order_id", "customer_id", "order_status", "order_date", "updated_at")
VERSION_COLUMNS = ("customer_id", "full_name", "address", "city", "state", "valid_from", "valid_to", "is_current")
TOMBSTONE = "deleted"


def _month(time: str) -> Column:
    return F.trunc(F.to_date(time), "month")


def _newest_struct() -> Column:
    return F.struct("updated_at", "order_status", "customer_id", "order_date")


def newest_rows(log: DataFrame) -> DataFrame:
    """The newest row of each order, tombstones included."""
    newest = log.groupBy("order_id").agg(F.max(_newest_struct()).alias("_n"))
    return newest.select(
        "order_id",
        F.col("_n.customer_id").alias("customer_id"),
        F.col("_n.order_status").alias("order_status"),
        F.col("_n.order_date").alias("order_date"),
        F.col("_n.updated_at").alias("updated_at"),
    )


def live(state: DataFrame) -> DataFrame:
    """Drop orders whose newest row is a tombstone or has no status."""
    return state.where(F.col("order_status").isNotNull() & (F.col("order_status") != TOMBSTONE))


def order_latest_state(log: DataFrame) -> DataFrame:
    """The newest live row of each order; ranked before the tombstone filter, so deletions stay deleted."""
    return live(newest_rows(log)).select(*LOG_COLUMNS)


def change_versions(log: DataFrame) -> DataFrame:
    """Every row of the log with ``rn``, its number among the rows of its order: 1 for the newest, without gaps.

    Identical rows are counted together and take consecutive numbers.
    """
    counted = log.groupBy(*LOG_COLUMNS).agg(F.count("*").alias("copies"))
    placed = rows_after(counted, "order_id", _newest_struct(), F.to_date("updated_at"), "copies", "newer")
    numbers = F.sequence(F.col("newer") + 1, F.col("newer") + F.col("copies"))
    return placed.select(*LOG_COLUMNS, F.explode(numbers.cast("array<int>")).alias("rn"))


def scd2_apply(dimension: DataFrame, moves: DataFrame) -> DataFrame:
    """Apply a batch of changes to a type 2 dimension and return the whole new dimension.

    Identical move rows count once.  Each id's moves apply in ``changed_at``
    order: the version current at the first move closes at that time, each
    move opens a version that the next move closes, and the last one stays
    current.  Every move makes a version; an unseen id gets only its moves.
    """
    distinct_moves = moves.select("customer_id", "full_name", "address", "city", "state", "changed_at").distinct()
    order = F.struct("changed_at", "full_name", "address", "city", "state")
    new_versions = next_in_order(distinct_moves, "customer_id", order, _month("changed_at"), "_next").select(
        "customer_id",
        "full_name",
        "address",
        "city",
        "state",
        F.col("changed_at").alias("valid_from"),
        F.col("_next.changed_at").alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())
    first_move = distinct_moves.groupBy("customer_id").agg(F.min("changed_at").alias("_first_move"))
    updated = dimension.join(first_move, "customer_id", "left")
    closes = F.col("is_current") & F.col("_first_move").isNotNull()
    kept = updated.select(
        "customer_id",
        "full_name",
        "address",
        "city",
        "state",
        "valid_from",
        F.when(closes, F.col("_first_move")).otherwise(F.col("valid_to")).alias("valid_to"),
        F.when(closes, F.lit(False)).otherwise(F.col("is_current")).alias("is_current"),
    )
    return kept.unionByName(new_versions.select(*VERSION_COLUMNS))


PRODUCT_VALUES = ("product_category_name", "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm")


def apply_product_load(versions: DataFrame | None, load: DataFrame, loaded_at) -> DataFrame:
    """The type 2 history of products after a load; without ``versions``, its first.

    A product whose category or a measure changed gets a new version from
    ``loaded_at``, and its open one ends there.  Products that the load lacks
    keep their open version.  The same load again changes nothing.
    """
    at, never = timestamp_literal(loaded_at), F.lit(None).cast("timestamp_ntz")
    if versions is None:
        return load.select("product_id", *PRODUCT_VALUES, at.alias("valid_from"), never.alias("valid_to"), F.lit(True).alias("is_current"))
    current = versions.where("is_current").select("product_id", F.struct(*PRODUCT_VALUES).alias("old"), "valid_from")
    met = current.join(load.select("product_id", F.struct(*PRODUCT_VALUES).alias("new")), "product_id", "full")
    changed = F.col("new").isNotNull() & ~F.col("new").eqNullSafe(F.col("old"))
    before = F.struct(F.col("old").alias("is"), F.col("valid_from"), F.when(changed, at).alias("valid_to"), (~changed).alias("is_current"))
    after = F.struct(F.col("new").alias("is"), at.alias("valid_from"), never.alias("valid_to"), F.lit(True).alias("is_current"))
    both = F.array(F.when(F.col("old").isNotNull(), before), F.when(changed, after))
    opened = met.select("product_id", F.explode(F.filter(both, lambda v: v.isNotNull())).alias("v"))
    opened = opened.select("product_id", "v.is.*", "v.valid_from", "v.valid_to", "v.is_current")
    return versions.where("not is_current").unionByName(opened)


def snapshot_as_of(dimension: DataFrame, as_of=None) -> DataFrame:
    """The version of each customer valid at ``as_of`` (default 2023-01-01 00:00:00)."""
    moment = timestamp_literal(as_of or "2023-01-01 00:00:00")
    return dimension.where(
        (F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment))
    ).select(*VERSION_COLUMNS)


def version_problems(dimension: DataFrame) -> DataFrame:
    """Duplicate starts, gaps or overlaps, bad current flags and empty ranges, one row per id and problem."""
    order = F.struct("valid_from", F.col("valid_to").isNull().alias("open"), "valid_to")
    framed = next_in_order(dimension, "customer_id", order, _month("valid_from"), "_after").select(
        "customer_id", "valid_from", "valid_to", "is_current", F.col("_after.valid_from").alias("_next"), F.col("_after").isNull().alias("_last")
    )
    closed = F.col("valid_to").isNotNull()
    problems = framed.select(
        "customer_id",
        F.array(
            F.when(closed & F.col("_next").isNotNull() & (F.col("valid_to") != F.col("_next")), F.lit("gap_or_overlap")),
            F.when(
                F.col("_last") & (closed | ~F.coalesce(F.col("is_current"), F.lit(False))), F.lit("bad_current")
            ),
            F.when(~F.col("_last") & (~closed | F.coalesce(F.col("is_current"), F.lit(True))), F.lit("bad_current")),
            F.when(closed & (F.col("valid_to") <= F.col("valid_from")), F.lit("bad_range")),
        ).alias("_p"),
    ).select("customer_id", F.explode("_p").alias("problem")).where(F.col("problem").isNotNull())
    duplicates = (
        dimension.groupBy("customer_id", "valid_from")
        .count()
        .where(F.col("count") > 1)
        .select("customer_id", F.lit("duplicate_start").alias("problem"))
    )
    return problems.unionByName(duplicates).distinct()


def order_customer_as_of(log: DataFrame, versions: DataFrame) -> DataFrame:
    """Each distinct (order, customer, order date) with the customer version valid at the order date.

    Versions are filed under every month of orders in which they are valid, and
    orders look only into their own month.  So a customer's orders are never
    all compared with all of its versions.
    """
    orders = log.where(F.col("customer_id").isNotNull()).select("order_id", "customer_id", "order_date").distinct()
    first, last = orders.agg(F.min(_month("order_date")), F.max(_month("order_date"))).first()
    start = F.greatest(_month("valid_from"), F.lit(first))
    end = F.least(_month("valid_to"), F.lit(last))
    months = F.when(start <= end, F.sequence(start, end, F.expr("interval 1 month")))
    v = versions.select(
        F.col("customer_id").alias("_cid"),
        "full_name",
        "city",
        "state",
        F.col("valid_from").alias("version_valid_from"),
        F.col("valid_to").alias("_valid_to"),
        F.explode(months).alias("_in"),
    )
    cond = (
        (F.col("customer_id") == F.col("_cid"))
        & (_month("order_date") == F.col("_in"))
        & (F.col("version_valid_from") <= F.col("order_date"))
        & (F.col("_valid_to").isNull() | (F.col("_valid_to") > F.col("order_date")))
    )
    return orders.join(v, cond, "left").select(
        "order_id", "customer_id", "order_date", "full_name", "city", "state", "version_valid_from"
    )


# SQL over the given tables stating the same results.
ORDER_LATEST_STATE_SQL = """
SELECT order_id, customer_id, order_status, order_date, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST,
         order_status DESC NULLS LAST, customer_id DESC NULLS LAST, order_date DESC NULLS LAST) AS rn
  FROM order_status_log)
WHERE rn = 1 AND order_status IS NOT NULL AND order_status <> 'deleted'
"""

ORDER_CHANGE_VERSIONS_SQL = """
SELECT order_id, customer_id, order_status, order_date, updated_at,
       CAST(row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, order_status DESC NULLS LAST,
            customer_id DESC NULLS LAST, order_date DESC NULLS LAST) AS INTEGER) AS rn
FROM order_status_log
"""

CUSTOMER_SNAPSHOT_AS_OF_SQL = """
SELECT customer_id, full_name, address, city, state, valid_from, valid_to, is_current
FROM customer_versions
WHERE valid_from <= TIMESTAMP '2023-01-01 00:00:00'
  AND (valid_to IS NULL OR valid_to > TIMESTAMP '2023-01-01 00:00:00')
"""

ORDER_CUSTOMER_AS_OF_SQL = """
SELECT o.order_id, o.customer_id, o.order_date, v.full_name, v.city, v.state, v.valid_from AS version_valid_from
FROM (SELECT DISTINCT order_id, customer_id, order_date FROM order_status_log WHERE customer_id IS NOT NULL) o
LEFT JOIN customer_versions v
  ON o.customer_id = v.customer_id AND v.valid_from <= o.order_date
 AND (v.valid_to IS NULL OR v.valid_to > o.order_date)
"""

CUSTOMER_SCD2_APPLY_SQL = """
WITH m AS (SELECT DISTINCT customer_id, full_name, address, city, state, changed_at FROM customer_moves),
first_move AS (SELECT customer_id, min(changed_at) AS fm FROM m GROUP BY customer_id)
SELECT d.customer_id, d.full_name, d.address, d.city, d.state, d.valid_from,
       CASE WHEN d.is_current AND f.fm IS NOT NULL THEN f.fm ELSE d.valid_to END AS valid_to,
       CASE WHEN d.is_current AND f.fm IS NOT NULL THEN false ELSE d.is_current END AS is_current
FROM customer_versions d LEFT JOIN first_move f ON d.customer_id = f.customer_id
UNION ALL
SELECT customer_id, full_name, address, city, state, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY customer_id ORDER BY changed_at, full_name, address, city, state) AS valid_to,
       lead(changed_at) OVER (PARTITION BY customer_id ORDER BY changed_at, full_name, address, city, state) IS NULL
         AS is_current
FROM m
"""
