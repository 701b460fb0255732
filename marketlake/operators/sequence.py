"""Neighbours and ranks in an order, without sorting a large group in one task."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PART, _ORDER, _NEXT = "_ml_part", "_ml_order", "_ml_next"


def next_in_order(rows: DataFrame, key: str, order: Column, part: Column, name: str) -> DataFrame:
    """Add the ``order`` struct of the next row with the same key; NULL for the key's last row.

    ``part`` must rise with ``order``, such as the month of a time.  Rows are
    sorted only within a key's part, and the last row of a part finds its
    successor among the first rows of the parts, so a key with a large share
    of all rows is spread over as many tasks as it has parts.
    """
    placed = rows.withColumn(_PART, part).withColumn(_ORDER, order)
    follows = F.lead(_ORDER).over(Window.partitionBy(key, _PART).orderBy(_ORDER))
    firsts = placed.groupBy(key, _PART).agg(F.min(_ORDER).alias("first"))
    later = F.lead("first").over(Window.partitionBy(key).orderBy(_PART))
    after = firsts.select(F.col(key).alias("_ml_key"), F.col(_PART).alias("_ml_of"), later.alias("_ml_later"))
    met = placed.withColumn(_NEXT, follows).join(after, F.col(key).eqNullSafe(F.col("_ml_key")) & F.col(_PART).eqNullSafe(F.col("_ml_of")))
    return met.select(*rows.columns, F.coalesce(_NEXT, "_ml_later").alias(name))


def rows_after(rows: DataFrame, key: str, order: Column, part: Column, copies: str, name: str) -> DataFrame:
    """Add how many rows with the same key come later in ``order``, each row counting ``copies`` times.

    ``part`` must rise with ``order``, as in :func:`next_in_order`.  Rows are
    sorted within a key's part only; of the later parts their counts are added.
    """
    placed = rows.withColumn(_PART, part).withColumn(_ORDER, order)
    later = (Window.unboundedPreceding, -1)
    inside = F.sum(copies).over(Window.partitionBy(key, _PART).orderBy(F.desc(_ORDER)).rowsBetween(*later))
    counts = placed.groupBy(key, _PART).agg(F.sum(copies).alias("held"))
    beyond = F.sum("held").over(Window.partitionBy(key).orderBy(F.desc(_PART)).rowsBetween(*later))
    after = counts.select(F.col(key).alias("_ml_key"), F.col(_PART).alias("_ml_of"), beyond.alias("_ml_later"))
    met = placed.withColumn(_NEXT, inside).join(after, F.col(key).eqNullSafe(F.col("_ml_key")) & F.col(_PART).eqNullSafe(F.col("_ml_of")))
    return met.select(*rows.columns, (F.coalesce(_NEXT, F.lit(0)) + F.coalesce("_ml_later", F.lit(0))).alias(name))


def fifth_bounds(rows: DataFrame, measures: dict[str, Column]) -> dict[str, list[Decimal | None]]:
    """For each measure, the least values that exceed at least 1, 2, 3 and 4 fifths of the rows.

    A bound is None where no value is that large.  Equal values are counted
    together and placed in ranges, which are ranked side by side.
    """
    each = F.array(*[F.struct(F.lit(name).alias("measure"), c.cast("decimal(38,2)").alias("value")) for name, c in measures.items()])
    values = rows.select(F.inline(each)).groupBy("measure", "value").count()
    # The checkpoint keeps the ranges: they are read twice.
    placed = values.repartitionByRange("measure", "value").withColumn(_PART, F.spark_partition_id()).checkpoint()
    ranges, earlier = Window.partitionBy("measure"), (Window.unboundedPreceding, -1)
    starts = placed.groupBy("measure", _PART).agg(F.sum("count").alias("rows")).select(
        "measure",
        _PART,
        F.coalesce(F.sum("rows").over(ranges.orderBy(_PART).rowsBetween(*earlier)), F.lit(0)).alias("start"),
        F.sum("rows").over(ranges).alias("total"),
    )
    inside = F.sum("count").over(Window.partitionBy("measure", _PART).orderBy("value").rowsBetween(*earlier))
    ranked = placed.withColumn("inside", F.coalesce(inside, F.lit(0))).join(starts, ["measure", _PART])
    smaller = F.col("start") + F.col("inside")
    bounds = ranked.groupBy("measure").agg(*[F.min(F.when(smaller * 5 >= F.col("total") * k, F.col("value"))) for k in range(1, 5)])
    return {measure: list(found) for measure, *found in bounds.collect()}
