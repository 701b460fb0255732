"""Chat templates and WARC archives as exact round trips; licences, quality and the corpus pipeline."""

import gzip
import hashlib
import random
import re
import textwrap
from pathlib import Path

import corpus_pipeline
from pyspark.sql import functions as F

from marketlake.llm import chat, licenses, quality, queries, warc


def test_conversations_are_read_back(spark):
    # Made-up turns of the template's own control strings.
    dice = random.Random(9)
    parts = ["<turn>", "</turn>\n", "</turn>", "\\", "\\l", "\\b", "<", "user\n", "\n", "é", "x", "\\n", "\U0001f600"]
    rows = [(c, t, dice.choice(["user", "assistant", "a\nb", "<turn>", None]), dice.choice([None, "".join(dice.choices(parts, k=dice.randint(0, 9)))])) for c in range(60) for t in range(dice.randint(1, 9))]
    rows += [(70, 1, "assistant", "same"), (70, 1, "assistant", "same"), (None, None, "user", "x"), (71, 0, "user", "plain text"), (71, 1, "assistant", "a" * 20000)]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, formatted string")
    done = chat.format_conversations(frame)
    found = {r.conv_id: r for r in done.select("conv_id", "formatted", chat.parsed(F.col("formatted")).alias("turns"), chat.trained_text(F.col("formatted"), F.col("loss_spans")).alias("trained")).collect()}
    source: dict = {}
    for conv, turn, role, text in rows:
        source.setdefault(conv, []).append((-1 if turn is None else turn, role or "", text or ""))
    assert set(found) == set(source)
    for conv, turns in source.items():
        turns = [t[1:] for t in sorted(turns)]
        assert [tuple(t) for t in found[conv].turns] == turns
        assert found[conv].trained == "".join(text for role, text in turns if role == "assistant")
        assert found[conv].formatted.count("<turn>") == found[conv].formatted.count("</turn>") == len(turns)
    assert "plain text" in found[71].formatted
    assert chat.format_conversations(frame.limit(0)).count() == 0


def test_archives_are_read_back(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_LINES", 7)
    large = "<p>" + "é" * 200
    pages = [(i, f"http://www.Site{i % 9}.example/a b/{i}?q={i}", f"<html>{i}\r\n\r\nWARC/1.1" * 20) for i in range(90)]
    pages += [(200 + i, f"http://copy.example/{i}", large) for i in range(5)] + [(300, "http://copy.example/0", "short"), (301, None, "short"), (302, "http://[bad", None), (303, "", ""), (None, "x", large)]
    frame = spark.createDataFrame([(*p, 1) for p in pages], "page_id long, url string, html string, key int")
    directory = warc.write_archive(frame.repartition(3), str(tmp_path / "archive"))
    assert directory.count() > 5
    found = {r.page_id: r for r in warc.read_captures(frame, directory, str(tmp_path / "archive")).collect()}
    assert set(found) == {p for p, _, _ in pages}
    for number, _, html in pages:
        payload, r = (html or "").encode(), found[number]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        first = 200 if html == large and number not in (None, 200) else None
        assert (r.record_type, r.refers_to) == (("revisit", first) if first else ("response", None))
        assert r.payload == (None if first else html or "")
    stored = gzip.decompress(b"".join(f.read_bytes() for f in sorted((tmp_path / "archive").glob("warc-*.gz")))).decode()
    assert stored.count("WARC-Type: revisit") == stored.count("WARC-Profile: ") == 4
    ids = re.findall("WARC-Record-ID: (.*)", stored)
    assert len(ids) == len(set(ids)) == len(pages)
    some = warc.read_captures(frame.where("page_id = 4"), directory, str(tmp_path / "archive")).collect()
    assert [r.page_id for r in some] == [4]
    nothing = warc.write_archive(frame.limit(0), str(tmp_path / "none"))
    assert warc.read_captures(frame, nothing, str(tmp_path / "none")).count() == 0


def test_many_captures_of_one_url_are_read_by_several_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_LINES", 50)
    monkeypatch.setattr(warc, "READ_BYTES", 50_000)
    pages = spark.range(3000).select(F.col("id").alias("page_id"), F.lit("http://one.example/").alias("url"), F.concat(F.lit("<p>"), F.col("id")).alias("html"))
    pages = pages.union(pages.where("page_id = 7"))
    found = warc.read_captures(pages, warc.write_archive(pages, str(tmp_path / "archive")), str(tmp_path / "archive"))
    tasks = found.groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) > 3 and max(r["count"] for r in tasks) < 1500
    assert sorted((r.page_id, r.payload) for r in found.collect()) == sorted([*((i, f"<p>{i}") for i in range(3000)), (7, "<p>7")])


def test_licenses(spark):
    mit = "Copyright (c) 2020 Some Person\n\n" + licenses.MIT.replace("sublicense", "sub-license").upper()
    rows = spark.createDataFrame([
        (1, mit), (2, "Prose.\nLicensed under the Apache License, Version 2.0.\nMore prose."), (3, "released under the MIT licence"),
        (4, "Licensed under the Apache License, Version 2.0, by nobody"), (5, None), (6, ""), (7, "This work is licensed under the GNU General Public License, version 3.\n" * 2), (8, "Licensed under CC BY-NC 4.0."),
    ], "doc_id long, text string")
    found = {(r.doc_id, r.license, r.whole_text, r.n_lines) for r in licenses.find_licenses(rows.withColumn("known", F.lit(1)), licenses.known_licenses(spark)).collect()}
    assert found == {(1, "MIT", True, 0), (2, "Apache-2.0", False, 1), (3, "MIT", True, 1), (7, "GPL-3.0", False, 2), (8, "CC-BY-NC-4.0", True, 1)}


def test_full_license_texts(spark):
    folder = Path(licenses.__file__).with_name("license_texts")
    texts = {file.stem: file.read_text() for file in folder.iterdir()}
    assert set(licenses.NAMES) - set(texts) == {"MIT", "ISC", "AGPL-3.0", "CC-BY-NC-4.0"}
    # Paragraphs on single lines and broken elsewhere; the owner is made up.
    for width in (50, 10**6):
        texts |= {f"{name} {width}": "\n\n".join(textwrap.fill(part, width, break_long_words=False, break_on_hyphens=False) for part in re.split(r"\n\s*\n", texts[name])) for name in ("Apache-2.0", "GPL-3.0", "MPL-2.0", "CC-BY-4.0")}
    texts["BSD-3-Clause owner"] = "BSD 3-Clause License\n\nCopyright (c) 2020 Some Person\n\n" + texts["BSD-3-Clause"].replace("the University", "Some Person").replace("THE REGENTS", "THE COPYRIGHT HOLDERS").replace("1. ", "* ").replace("2. ", "* ").replace("3. ", "* ")
    docs = spark.createDataFrame([*texts.items(), ("half", texts["GPL-3.0"][:9000])], "doc_id string, text string")
    found = {(r.doc_id, r.license) for r in licenses.find_licenses(docs, licenses.known_licenses(spark)).where("whole_text").collect()}
    assert found == {(name, name.split()[0]) for name in texts}


def test_quality_of_held_out_documents(spark, sf001):
    scored = queries.quality_scores(spark, sf001.replace("sf0.01", "sf0.1")).where("held_out")
    labels = queries.read(spark, sf001.replace("sf0.01", "sf0.1"), "labels")
    right = scored.join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("quality")).cast("double"))).first()[0]
    assert right > 0.98


def test_quality_without_labels(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, ""), (3, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (2, 1)], "doc_id long, quality int")
    assert {r.score for r in quality.with_scores(docs, quality.fit(docs, labels)).collect()} == {1.0}
    assert {r.score for r in quality.with_scores(docs, quality.fit(docs, labels.limit(0))).collect()} == {0.5}


def test_pipeline_keeps_columns_and_clean_documents(spark, sf001):
    docs = queries.read(spark, sf001, "documents").withColumn("Score", F.lit(1)).withColumn("leaks", F.lit("x"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.columns, stage(spark, docs, sf001).checkpoint()
        assert docs.columns == columns, name
    assert docs.count() > 700
    assert corpus_pipeline.tokenized(spark, docs, sf001).where("size(token_ids) > 0").count() == docs.where("text <> ''").count()
