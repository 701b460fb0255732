"""Column expressions shared by the cleaners, curated tables and reports.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and run on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_pack(*cols: str) -> Column:
    """One JSON object per row holding the given columns; NULL fields stay as JSON null."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def _type_sql(dtype: T.DataType | str) -> str:
    return dtype if isinstance(dtype, str) else dtype.simpleString()


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def strict_cast(c: Column | str, dtype: T.DataType | str, what: str = "value") -> Column:
    """Cast that fails the job, rather than giving NULL, on a value that does not convert."""
    if isinstance(c, str):
        # One SQL expression is parsed in a single call, instead of a dozen column-builder calls.
        name, t = f"`{c}`", _type_sql(dtype)
        return F.expr(
            f"CASE WHEN {name} IS NULL THEN CAST(NULL AS {t}) ELSE coalesce(try_cast({name} AS {t}), "
            f"CAST(raise_error(concat({_quote('cannot cast ' + what + ': ')}, CAST({name} AS STRING))) AS {t})) END"
        )
    c = _col(c)
    converted = c.try_cast(dtype)
    return F.when(c.isNull(), F.lit(None).cast(dtype)).otherwise(
        F.coalesce(converted, F.raise_error(F.concat(F.lit(f"cannot cast {what}: "), c.cast("string"))).cast(dtype))
    )


def wall_clock(c: Column | str, what: str = "timestamp") -> Column:
    """Text 'YYYY-MM-DD HH:MM:SS' as a timestamp without time zone; bad text fails the job."""
    return strict_cast(c, T.TimestampNTZType(), what)


def whole_int(c: Column | str, what: str = "count") -> Column:
    """A whole-valued number as int: 40.0 gives 40, 40.5 fails the job, NULL stays NULL."""
    if isinstance(c, str):
        name = f"`{c}`"
        fail = f"raise_error(concat({_quote(what + ' is not whole: ')}, CAST({name} AS STRING)))"
        return F.expr(
            f"CASE WHEN {name} IS NULL THEN CAST(NULL AS INT) WHEN {name} = floor({name}) THEN "
            f"coalesce(try_cast({name} AS INT), CAST({fail} AS INT)) ELSE CAST({fail} AS INT) END"
        )
    c = _col(c)
    return F.when(c.isNull(), F.lit(None).cast("int")).when(
        c == F.floor(c), strict_cast(c, "int", what)
    ).otherwise(F.raise_error(F.concat(F.lit(f"{what} is not whole: "), c.cast("string"))).cast("int"))


def digits(c: Column | str, dtype: T.DataType) -> Column:
    """A numeric code (such as a zip prefix) as plain decimal digits: 1037, never 01037 or 1037.0."""
    c = _col(c)
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return F.when(c.isNull(), F.lit(None).cast("string")).when(c == F.floor(c), c.cast("decimal(38,0)").cast("string")).otherwise(
            F.raise_error(F.concat(F.lit("code is not whole: "), c.cast("string"))).cast("string")
        )
    if isinstance(dtype, T.StringType):
        return c
    return c.cast("string")


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing ASCII spaces only; tabs and other white space stay."""
    return F.trim(_col(c))


def state_code(c: Column | str) -> Column:
    """A state code trimmed of spaces and upper-cased."""
    return F.upper(F.trim(_col(c)))


def money(c: Column | str, what: str = "amount") -> Column:
    """A stored number as decimal(18,2), rounded half away from zero."""
    return strict_cast(c, T.DecimalType(18, 2), what)


def whole_days(end: Column | str, start: Column | str) -> Column:
    """Whole 24-hour days from start to end, truncated toward zero; NULL if either is NULL."""
    return F.extract(F.lit("DAY"), _col(end) - _col(start)).cast("int")


def elapsed_hours(end: Column | str, start: Column | str) -> Column:
    """Signed hours from start to end: interval seconds divided by 3600, as a double."""
    return (_col(end) - _col(start)).cast("decimal(20,6)").cast("double") / F.lit(3600.0)


def on_time(actual: Column | str, due: Column | str) -> Column:
    """True when actual is at or before due; false otherwise, including when either is NULL."""
    return F.coalesce(_col(actual) <= _col(due), F.lit(False))


def padded_month_name(d: Column | str) -> Column:
    """English full month name right-padded with spaces to 9 characters."""
    return F.rpad(F.date_format(_col(d), "MMMM"), 9, " ")


def padded_day_name(d: Column | str) -> Column:
    """English full day name right-padded with spaces to 9 characters."""
    return F.rpad(F.date_format(_col(d), "EEEE"), 9, " ")


def is_weekend(d: Column | str) -> Column:
    """Saturday or Sunday."""
    return F.dayofweek(_col(d)).isin(1, 7)


def period_label(month_name: Column | str, year: Column | str) -> Column:
    """'January 2023' from a padded month name and a year."""
    return F.concat(F.rtrim(_col(month_name)), F.lit(" "), _col(year).cast("string"))


def great_circle_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column, radius_km: float = 6371.0) -> Column:
    """Haversine distance in kilometres on a sphere."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlng = F.radians(lng2) - F.radians(lng1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlng / 2), 2)
    return F.lit(2.0 * radius_km) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
