"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Word separators: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE = "\\x20\\x09-\\x0D"


def spare_name(df: DataFrame, wanted: str) -> str:
    """A column name that the frame does not have yet, whatever the case of its letters."""
    taken = {name.lower() for name in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def text_digest(text: Column | str) -> Column:
    """Hash of a text that, next to the document's id, tells apart rows that share an id."""
    return F.xxhash64(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))


def input_bytes(df: DataFrame, text_col: str) -> int:
    """Size in bytes of all texts in a column."""
    return df.agg(F.sum(F.octet_length(text_col))).first()[0] or 0


def join_counted(rows: DataFrame, values: DataFrame, key: str, count: str) -> DataFrame:
    """The rows with the columns of ``values``, which has one row for each key and the number of rows that hold it.

    Keys of more than a thousandth of all rows, so a thousand keys at most, are
    sent to every task. So no key gathers its rows in one place. Both frames are
    read twice and should be checkpointed.
    """
    most = (values.agg(F.sum(count)).first()[0] or 0) // 1000
    often, others = values.where(F.col(count) > most), values.where(F.col(count) <= most)
    here = rows.join(F.broadcast(often), key)
    return here.unionByName(rows.join(F.broadcast(often.select(key)), key, "left_anti").join(others, key)).drop(count)
