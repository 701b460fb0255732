"""CSV sources: single tables, whole manifests, and the reviews export.

Files are parsed by Spark's CSV reader on the executors: a byte-order mark
is dropped, double-quoted values may hold doubled quotes and line breaks,
and text keeps its spaces.  Several tasks share a large file.  Where quoted texts
hold line breaks, which ``multi_line`` tells, lines are first put together to
records.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.plans.store import LayerStore
from marketlake.sources.tables import SOURCE_SCHEMAS

# Sources whose texts hold line breaks.
WITH_LINE_BREAKS = frozenset({"order_reviews"})

# Tokens a CSV export uses for a missing value (the defaults of the pandas CSV reader),
# read as NULL together with the empty field.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def _options(multi_line: bool) -> dict[str, str]:
    return {"multiLine": str(multi_line).lower(), "quote": '"', "escape": '"', "encoding": "UTF-8", "mode": "FAILFAST"}


def _missing_as_null(c: str) -> Column:
    col = F.col(f"`{c}`")
    return F.when(col.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(col)


def _require_path(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        raise FileNotFoundError(path)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Columns file, number (from 1) and record: the records of CSV files whose quoted texts may hold line breaks.

    A line goes on with the record before it if the file has an odd number of
    quotes up to there.  Each block of a file counts its own quotes, and only
    the blocks' totals are gathered.  So a field that holds quotes must be quoted
    itself.  Lines end with a line feed, which a carriage return may precede.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
        "value",
        (F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))).alias("quotes"),
    )
    so_far = Window.partitionBy("file", "block").orderBy("line").rowsBetween(Window.unboundedPreceding, 0)
    odd = F.pmod(F.sum("quotes").over(so_far) - F.col("quotes"), F.lit(2))
    # How many records have begun in the block, if it begins outside quotes and if it begins inside them.
    begun = lines.withColumn("odd", odd).select("*", F.sum(1 - F.col("odd")).over(so_far).alias("outside"), F.sum("odd").over(so_far).alias("inside")).checkpoint()
    totals = begun.groupBy("file", "block").agg(F.sum("quotes"), F.max("outside"), F.max("inside")).collect()
    starts, last = [], None
    for file, block, quotes, outside, inside in sorted(map(tuple, totals)):
        if file != last:
            last, within, before = file, 0, 0
        starts.append((file, block, within, before))
        before += inside if within else outside
        within = (within + quotes) % 2
    known = spark.createDataFrame(starts, "file string, block long, within long, before long")
    number = F.col("before") + F.when(F.col("within") == 1, F.col("inside")).otherwise(F.col("outside"))
    parts = F.array_sort(F.collect_list(F.struct("block", "line", "value")))
    records = begun.join(F.broadcast(known), ["file", "block"]).groupBy("file", number.alias("number")).agg(F.array_join(parts["value"], "\n").alias("record"))
    return records.withColumn("record", F.regexp_replace("record", "\\r\\z", ""))


def read_csv_text(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """A CSV file (or folder of parts) as text columns, missing-value tokens as NULL."""
    _require_path(spark, path)
    raw = spark.read.options(header=True, **_options(multi_line)).csv(path)
    if multi_line and raw.columns:
        rows = read_records(spark, path).where("number > 1 and record <> ''")
        raw = rows.select(F.from_csv("record", ", ".join(f"`{c}` string" for c in raw.columns), _options(True)).alias("row")).select("row.*")
    return raw.select(*[_missing_as_null(c).alias(c) for c in raw.columns])


def infer_types(text: DataFrame) -> DataFrame:
    """Give each text column the narrowest of bigint, double or string that holds all its values.

    One aggregate pass decides all columns; NULLs do not count against a type.
    """
    checks = []
    for c in text.columns:
        col = F.col(f"`{c}`")
        checks.append(F.min(F.when(col.isNull(), True).otherwise(col.try_cast("long").isNotNull())).alias(f"l_{c}"))
        checks.append(F.min(F.when(col.isNull(), True).otherwise(col.try_cast("double").isNotNull())).alias(f"d_{c}"))
    if not checks:
        return text
    fits = text.agg(*checks).first()
    out = []
    for c in text.columns:
        col = F.col(f"`{c}`")
        if fits[f"l_{c}"] is True:
            out.append(col.cast("long").alias(c))
        elif fits[f"d_{c}"] is True:
            out.append(col.cast("double").alias(c))
        else:
            out.append(col.alias(c))
    return text.select(*out)


def csv_ingest(
    spark: SparkSession, path: str, schema: T.StructType | None = None, multi_line: bool = False
) -> DataFrame:
    """Read one CSV source: with a schema, columns are cast to it by header name; otherwise inferred."""
    text = read_csv_text(spark, path, multi_line)
    if schema is None:
        return infer_types(text)
    missing = [f.name for f in schema.fields if f.name not in text.columns]
    if missing:
        raise ValueError(f"{path}: missing columns {missing}")
    return text.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def read_reviews_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The reviews export: quoted comments span lines."""
    return csv_ingest(spark, path, schema, multi_line=True)


def load_manifest(
    spark: SparkSession,
    manifest: Mapping[str, str],
    store: LayerStore,
    multi_line: Mapping[str, bool] | None = None,
    layer: str = "source",
) -> list[tuple[str, int]]:
    """Load every file named in the manifest into the source layer; all tables are published together.

    Known sources have declared types, others are inferred.  A missing or
    unreadable file raises before anything is published.
    Returns the rows loaded per table.
    """
    from marketlake.plans.pipeline import run_together

    for path in manifest.values():
        _require_path(spark, path)
    run_id = store.new_run_id()

    def load(name: str, path: str):
        def run() -> int:
            store.write(layer, run_id, name, csv_ingest(spark, path, SOURCE_SCHEMAS.get(name), (multi_line or {}).get(name, name in WITH_LINE_BREAKS)))
            return store.count(layer, run_id, name)

        return run

    loaded = run_together({name: load(name, path) for name, path in manifest.items()})
    counts = [(name, loaded[name]) for name in manifest]
    store.publish(layer, run_id, [name for name, _ in counts])
    return counts
