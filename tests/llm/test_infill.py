"""Texts cut for filling in their middle, against plain slicing."""

import hashlib

import pytest
from pyspark.sql import functions as F

from marketlake.llm import infill, queries


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_infill(doc_id: int | None, text: str) -> tuple:
    drawn = digest(f"1:{'' if doc_id is None else doc_id}")
    first, second, cut, order = (int(drawn[i : i + 8], 16) for i in range(0, 32, 8))
    if text == "" or cut % 100 >= 90 or "<P>" in text or "<S>" in text or "<M>" in text:
        return len(text), "plain", None, None, text
    a, b = sorted((first % (len(text) + 1), second % (len(text) + 1)))
    p, m, s = text[:a], text[a:b], text[b:]
    return (len(text), "spm", a, b - a, f"<S>{s}<P>{p}<M>{m}") if order % 100 < 20 else (len(text), "psm", a, b - a, f"<P>{p}<S>{s}<M>{m}")


def test_odd_texts_are_cut_and_restored(spark):
    texts = ["", None, "a", "é\r\n 😀x", "<", "<P", "has <M> in it", "x" * 300_000, "same", "same", *(f"text {i} <" for i in range(60))]
    rows = [(i, t, "old", 1) for i, t in enumerate(texts)] + [(3, texts[3], "old", 1), (None, "no id", "old", 1), (None, None, "old", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Form string, extra int")
    made = infill.with_infill(docs.repartition(3))
    assert made.columns == ["doc_id", "text", "extra", *infill.ADDED]
    found = made.withColumn("back", infill.restored(F.col("infill"), F.col("form"))).collect()
    assert sorted(map(str, ((r.doc_id, r.text) for r in found))) == sorted(map(str, ((r[0], r[1]) for r in rows)))
    for r in found:
        assert (r.units, r.form, r.prefix_chars, r.middle_chars, r.infill) == plain_infill(r.doc_id, r.text or "")
        assert r.back == (r.text or "")
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert infill.with_infill(docs.limit(0)).count() == 0


def test_words_are_not_cut_apart(spark):
    words = r"\s*\S+\s*"
    docs = spark.createDataFrame([(i, "one two  three four") for i in range(30)], "doc_id long, text string")
    for r in infill.with_infill(docs, unit=words).where("form <> 'plain'").collect():
        assert r.units == 4 and {r.prefix_chars, r.prefix_chars + r.middle_chars} <= {0, 4, 9, 15, 19}
    with pytest.raises(Exception, match="doesn't cover"):
        infill.with_infill(docs, unit="[a-z]").collect()


def test_query_over_documents(spark, sf0001):
    docs = {r.doc_id: r.text or "" for r in queries.read(spark, sf0001, "documents").collect()}
    found = queries.infill_texts(spark, sf0001).collect()
    assert len(found) == len(docs)
    for r in found:
        *facts, text = plain_infill(r.doc_id, docs[r.doc_id])
        assert tuple(r) == (r.doc_id, *facts, digest(text), digest(docs[r.doc_id]))
