"""Groups of documents with common shingles, against all pairs compared in full."""

import random

import numpy as np

from marketlake.llm import components, minhash, queries
from marketlake.llm.repeats import WordHashes
from tests.llm.test_duplicates import groups

SCHEMA = "doc_id long, text string, node int, bands string"


def plain_set(text: str | None) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))) if words else frozenset()


def similar(a: frozenset, b: frozenset) -> bool:
    return bool(a and b) and 100 * len(a & b) >= 80 * len(a | b)


def expected_rows(rows: list[tuple]) -> list[str]:
    """Rows are (id, text); ids may repeat or be missing."""
    sets = [plain_set(t) for _, t in rows]
    root = groups(list(range(len(rows))), lambda a, b: similar(sets[a], sets[b]))
    out = []
    for k, (i, _) in enumerate(rows):
        ids = [rows[j][0] for j in root if root[j] == root[k] and rows[j][0] is not None] if sets[k] else [i]
        least = min(ids, default=None)
        out.append(str((i, len(sets[k]), least, i == least)))
    return sorted(out)


def made_up_texts() -> list[str | None]:
    """Groups of copies with few and with many changed words, a passage that many texts share, and odd texts."""
    dice = random.Random(5)
    words = ["".join(dice.choices("abcdefgh", k=5)) for _ in range(900)]
    texts = []
    for changes, copies in ((3, 60), (9, 60), (6, 30)):
        base = dice.choices(words, k=220)
        for _ in range(copies):
            copy = list(base)
            for _ in range(dice.randint(0, changes)):
                copy[dice.randrange(220)] = dice.choice(words)
            texts.append(" ".join(copy))
    passage = " ".join(dice.choices(words, k=60))
    texts += [f"{passage} {' '.join(dice.choices(words, k=40))}" for _ in range(60)]
    return [*texts, *texts[:5], texts[3].upper(), "", " \n", None, "one", "ONE", "two words", "two  words", "a b c d e", "b c d e", "x " * 50, "x " * 9, "é É é É"]


def test_groups_of_common_shingles(spark, monkeypatch):
    rows = [*enumerate(made_up_texts()), (None, "one"), (None, "nothing like it"), (2, "another text of row two"), (2, None)]
    frame = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)
    expected = expected_rows(rows)
    for part in (minhash.PART, 7):  # band values held by more nodes are compared in parts
        monkeypatch.setattr(minhash, "PART", part)
        assert sorted(str(tuple(r)) for r in minhash.near_duplicates(frame.repartition(4)).collect()) == expected
    assert minhash.near_duplicates(frame.limit(0)).count() == 0


def test_a_group_of_near_copies_has_one_link_a_document(spark, monkeypatch):
    dice, counts = random.Random(8), []
    base, texts = [str(n) for n in range(300)], []
    for _ in range(150):
        copy = list(base)
        for _ in range(2):  # any two copies have about nine tenths of their shingles in common
            copy[dice.randrange(300)] = str(dice.randrange(10**6))
        texts.append((len(texts), " ".join(copy)))

    def connected(links):
        counts.append(links.count())
        return components.connected_components(links)

    monkeypatch.setattr(minhash, "connected_components", connected)
    found = minhash.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"))
    assert [r.doc_id for r in found.where("kept").collect()] == [0]
    assert sum(counts) < 2 * len(texts)


def test_copies_that_are_only_like_their_original_are_compared_with_it(spark, monkeypatch):
    dice, counts, confirmed = random.Random(9), [], minhash.confirmed
    base = [str(n) for n in range(300)]
    texts = [(0, " ".join(base))]
    for _ in range(150):
        copy = list(base)
        for n in range(5):  # 0.87 like the original, 0.76 like each other
            copy[60 * n + dice.randrange(5, 55)] = str(dice.randrange(10**6))
        texts.append((len(texts), " ".join(copy)))

    def counted(pairs, *rest):
        counts.append(pairs.count())
        return confirmed(pairs, *rest)

    monkeypatch.setattr(minhash, "confirmed", counted)
    found = minhash.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"))
    assert [r.doc_id for r in found.where("kept").collect()] == [0]
    assert sum(counts) < 2 * len(texts)


def test_estimates_follow_the_similarity(spark):
    dice, rows = np.random.default_rng(6), []
    for size in (20, 300, 5000):
        for common in (0.0, 0.5, 0.8, 1.0):
            shared = int(size * common)
            own = (size - shared) // 2
            hashes = dice.integers(0, 1 << 63, size, np.uint64)
            a, b = hashes[: shared + own], np.concatenate([hashes[:shared], hashes[shared + own :]])
            rows.append((minhash.signature(a).tolist(), minhash.signature(b).tolist(), shared / size))
    found = spark.createDataFrame(rows, "a array<long>, b array<long>, true double").select("true", minhash.similarity("a", "b").alias("estimate"))
    assert all(abs(r.true - r.estimate) < 0.1 for r in found.collect())


def test_a_long_text_has_the_minima_of_its_parts():
    words = [f"w{i}" for i in range(3 * minhash.STRIDE)]
    hashes = minhash.shingles(" ".join(words), 4, WordHashes())
    assert len(hashes) == len(words) - 3
    least = np.multiply.outer(minhash.FACTORS, (hashes >> np.uint64(32)).astype(np.uint32)).min(axis=1)
    assert (minhash.signature(hashes).view(np.uint8) == least.astype(np.uint8)).all()


def test_query_over_documents(spark, sf0001):
    rows = [(r.doc_id, r.text) for r in queries.read(spark, sf0001, "documents").collect()]
    found = queries.documents_with_common_shingles(spark, sf0001)
    assert found.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert sorted(str(tuple(r)) for r in found.collect()) == expected_rows(rows)
