"""Database tables that are replaced as a whole, and CSV files that several tasks read."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marketlake.sources import files

DATABASE = "jdbc:derby:memory:sources;create=true"


def test_a_large_csv_file_is_read_by_several_tasks(spark, tmp_path):
    lines = "\n".join(f'{i},"text, ""{i}"""' for i in range(5000))
    (tmp_path / "large.csv").write_text(f"n,t\n{lines}\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        found = files.csv_ingest(spark, str(tmp_path / "large.csv"))
        assert found.groupBy(F.spark_partition_id()).count().count() > 3
        assert found.agg(F.sum("n"), F.max("t")).first() == (12497500, 'text, "999"')
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_line_breaks_in_texts_need_whole_files(spark, tmp_path):
    (tmp_path / "small.csv").write_text('n,t\n1,"two\nlines"\n')
    assert [tuple(r) for r in files.csv_ingest(spark, str(tmp_path / "small.csv"), multi_line=True).collect()] == [(1, "two\nlines")]


def test_records_with_line_breaks_are_read_by_several_tasks(spark, tmp_path):
    """Texts made up for the test, one of them longer than a block, in files with either line end."""
    texts = [("a\r\nb\n\n", 'say "x"\n', ",\n\"", "plain", None, " é\n ")[i % 6] for i in range(3000)]
    texts[700] = "long\n" * 8000
    field = lambda text: "" if text is None else '"' + text.replace('"', '""') + '"'
    for number, end in enumerate(("\n", "\r\n")):
        lines = ["\ufeffn,t", *(f"{i},{field(text)}" for i, text in enumerate(texts) if i % 2 == number), ""]
        (tmp_path / f"{number}.csv").write_bytes(end.join(lines).encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        read = files.read_csv_text(spark, str(tmp_path), multi_line=True)
        assert read.columns == ["n", "t"]
        assert sorted((int(n), t) for n, t in read.collect()) == list(enumerate(texts))
        assert spark.read.text(str(tmp_path)).select("_metadata.file_block_start").distinct().count() == 4
        assert files.read_records(spark, str(tmp_path)).groupBy("file").agg(F.max("number")).count() == 2
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
