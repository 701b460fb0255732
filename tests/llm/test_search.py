"""Nearest vectors and benchmark leaks against brute force."""

import random

import numpy as np
from pyspark.sql import functions as F

from marketlake.llm import decontaminate, neighbours


def ranked(vectors: dict[int, np.ndarray], query: int, k: int) -> list[int]:
    return sorted((i for i in vectors if i != query), key=lambda i: (-float(np.dot(vectors[i], vectors[query])), i))[:k]


def test_nearest_vectors(spark):
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in np.float32(v)]) for i, v in enumerate(rng.normal(size=(1500, 24)))]
    rows += [(i, rows[40][1]) for i in range(2000, 2060)]  # copies
    vectors = {i: np.array(v) for i, v in rows}
    odd = [(3000, None), (3001, [0.0] * 24), (3002, [float("nan")] * 24), (3003, [None] * 24), (3004, [float("inf")] * 24), (None, [1.0] * 24), (7, rows[7][1])]
    frame = spark.createDataFrame([(i, v, 0) for i, v in rows + odd], "vec_id long, embedding array<float>, rank int")
    found: dict[int, list] = {}
    for r in neighbours.nearest(frame, F.col("id") % 20 == 0, k=20).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert set(found) == {i for i in vectors if i % 20 == 0}
    hits = 0
    for query, near in found.items():
        assert [n for n, _, _ in near] == list(range(1, 21))
        assert all(abs(s - float(np.dot(vectors[i], vectors[query]))) < 1e-9 for _, i, s in near)
        assert [(-s, i) for _, i, s in near] == sorted((-s, i) for _, i, s in near)
        hits += len({i for _, i, _ in near} & set(ranked(vectors, query, 20)))
    assert hits >= 0.9 * 20 * len(found)
    assert [i for _, i, _ in found[40]] == list(range(2000, 2020))  # ties go to the smaller id


def test_queries_meet_a_share_that_falls_with_the_table(spark):
    rng, shares = np.random.default_rng(7), []
    for count in (1000, 16000):
        frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rng.normal(size=(count, 32)))], "id long, vector array<double>")
        drawers = neighbours.drawers_of(count)
        shelved, asked = (neighbours.filed(frame.where(f"id % {n} = 0"), 2, probes, drawers, 1) for n, probes in ((1, 1), (100, neighbours.PROBES)))
        held = shelved.groupBy("file", F.col("drawers")[0].alias("drawer")).count()
        met = asked.select("id", "file", F.explode("drawers").alias("drawer")).join(held, ["file", "drawer"]).agg(F.sum("count")).first()[0]
        shares.append(met / (2 * count * (count // 100)))
    assert shares[1] < 0.7 * shares[0]


def test_files_and_their_queries_are_split(spark, monkeypatch):
    rng = np.random.default_rng(8)
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rng.normal(size=(400, 16)))], "vec_id long, embedding array<double>")
    whole = neighbours.nearest(frame, F.col("id") % 5 == 0, k=3)
    rows = sorted(map(tuple, whole.collect()))
    monkeypatch.setattr(neighbours, "FILE_ROWS", 3)
    assert sorted(map(tuple, neighbours.nearest(frame, F.col("id") % 5 == 0, k=3).collect())) == rows


def test_few_and_no_vectors(spark):
    frame = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [-1.0, 0.0])], "vec_id long, embedding array<double>")
    found = neighbours.nearest(frame, F.col("id") == 0, probes=4).collect()
    assert [(r["rank"], r.vec_id) for r in sorted(found, key=lambda r: r["rank"])] == [(1, 1), (2, 2)]
    assert neighbours.nearest(frame.limit(0), F.col("id") == 0).count() == 0


def test_small_tables_are_ranked_in_full(spark):
    rng = np.random.default_rng(2)
    vectors = {i: rng.normal(size=64) for i in range(15)}
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()], "vec_id long, embedding array<double>")
    found = neighbours.nearest(frame, F.col("id") < 3, k=20).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id) for r in found] == [(q, i) for q in range(3) for i in ranked(vectors, q, 20)]


def test_vectors_of_several_lengths(spark):
    rng = np.random.default_rng(3)
    rows = [(0, [1.0]), (1, [2.0]), *((i, rng.normal(size=8).tolist()) for i in range(2, 200))]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("id") % 20 == 0, k=5).collect()
    assert [r.vec_id for r in found if r.query_id == 0] == [1]
    assert {r.query_id for r in found} == set(range(0, 200, 20)) and all(r.vec_id > 1 for r in found if r.query_id)


def edited(text: str, edits: int, dice: random.Random) -> str:
    letters = list(text)
    for _ in range(edits):
        at = dice.randrange(len(letters))
        letters[at : at + 1] = dice.choice(["", dice.choice("aeiost"), letters[at] + dice.choice("aeiost")])
    return "".join(letters)


def test_benchmark_items_are_found_with_small_edits(spark):
    dice = random.Random(6)
    words = ["".join(dice.choices("abcdeinorst", k=dice.randint(2, 9))) for _ in range(3000)]
    prose = lambda n: " ".join(dice.choices(words, k=n))
    items = [(i, prose(dice.randint(12, 50)).capitalize() + ".") for i in range(60)]
    docs = [(i, f"{prose(40)}\n{text}\n{prose(30)}") for i, text in items]
    docs += [(100 + i, f"{prose(20)} {edited(text, len(text) // 33, dice)} {prose(9)}") for i, text in items]
    docs += [(200 + i, prose(300)) for i in range(60)] + [(300, ""), (301, None), (302, items[5][1] * 2), (303, items[7][1][: len(items[7][1]) // 2])]
    bench = spark.createDataFrame([*items, (None, "no id here"), (98, None), (99, "word")], "item_id long, text string")
    frame = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, edits int")
    found = {r.doc_id: {x["item_id"]: x["edits"] for x in r.leaks} for r in decontaminate.with_leaks(frame, bench).collect()}
    assert all(found[i] == {i: 0} for i, _ in items) and found[302] == {5: 0}
    assert sum(i in found[100 + i] for i, _ in items) >= 0.95 * len(items)
    assert not any(found[200 + i] for i in range(60)) and not found[300] and not found[301] and not found[303]
    assert all(not r.leaks for r in decontaminate.with_leaks(frame, bench.limit(0)).collect())


def test_every_item_at_the_edit_limit_is_found():
    dice = random.Random(7)
    words = ["".join(dice.choices("abcdeinorstñé", k=dice.randint(1, 9))) for _ in range(400)]
    items = [(i, " ".join(dice.choices(words, k=n))) for i, n in enumerate([2, 3, 5, 8, 13, 40, 400] * 12)]
    known = decontaminate.Items(items, decontaminate.EDIT_SHARE)
    texts = [" ".join([*dice.choices(words, k=9), edited(text, len(text) // 10, dice), *dice.choices(words, k=9)]) for _, text in items]
    n_found = 0
    for (i, text), doc, leaks in zip(items, texts, known.leaks(texts)):
        edits = decontaminate.edit_distance_within(text, decontaminate.plain(doc))
        assert {x["item_id"]: x["edits"] for x in leaks}.get(i) == (edits if edits <= len(text) // 10 else None)
        n_found += edits <= len(text) // 10
    assert n_found >= 0.9 * len(items)


def test_items_without_spaces_are_found(spark):
    # Made-up questions, some deliberately altered.
    items = [(1, "水在标准大气压下的沸点是多少摄氏度?"), (2, "日本で一番高い山は何ですか。 その高さは何メートルですか。"), (3, "น้ำเดือดที่อุณหภูมิเท่าใด"), (4, "Photosynthesis"), (5, "?!")]
    docs = [(10 + i, f"以前{text}以后") for i, text in items]
    docs += [(20, "问题:水在标准大气压下的沸点为多少摄氏度?"), (21, "日本で一番低い山は何ですか。 その長さは何メートルですか。"), (22, "photosinthesis")]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    found = {r.doc_id: {x["item_id"]: x["edits"] for x in r.leaks} for r in decontaminate.with_leaks(frame, spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert found == {11: {1: 0}, 12: {2: 0}, 13: {3: 0}, 14: {4: 0}, 15: {}, 20: {1: 1}, 21: {2: 2}, 22: {4: 1}}


def test_shards_give_the_same_leaks(spark, monkeypatch):
    items = [(i, f"item {i} says number{i} and then letter{i * 7} for ever{i}") for i in range(9)]
    bench, docs = spark.createDataFrame(items, "item_id long, text string"), spark.createDataFrame([(1, " ".join(t for _, t in items))], "doc_id long, text string")
    monkeypatch.setattr(decontaminate, "SHARD_BYTES", 100)
    assert {x["item_id"] for x in decontaminate.with_leaks(docs, bench).first().leaks} == set(range(9))


def test_edit_distance():
    dice = random.Random(8)

    def plain(item: bytes, text: bytes) -> int:
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item, 1):
            new = [i]
            for j, b in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
            row = new
        return min(row)

    for _ in range(2000):
        item, text = bytes(dice.choices(b"abc", k=dice.randint(1, 9))), bytes(dice.choices(b"abc", k=dice.randint(0, 14)))
        assert decontaminate.edit_distance_within(item, text) == plain(item, text)
