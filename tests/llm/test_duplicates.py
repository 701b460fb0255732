"""Near-duplicates and repeated passages against brute force."""

import hashlib
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import xxhash

from marketlake.llm import repeats, simhash
from marketlake.llm.components import connected_components

SCHEMA = "doc_id long, text string, fingerprint string, marks int"


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(nodes: list[int], linked) -> dict[int, int]:
    root = {n: n for n in nodes}

    def find(n: int) -> int:
        while root[n] != n:
            n = root[n]
        return n

    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {n: find(n) for n in nodes}


def near_copies() -> list[str | None]:
    """Made-up texts: near copies, exact copies, short, empty and missing ones."""
    dice = random.Random(2)
    words = ["".join(dice.choices("abcdeft", k=5)) for _ in range(400)]
    base = dice.choices(words, k=300)
    texts = []
    for _ in range(60):
        copy = list(base)
        for _ in range(dice.randint(0, 3)):
            copy[dice.randrange(300)] = dice.choice(words)
        texts.append(" ".join(copy))
    return [*texts, *texts[:5], *(" ".join(dice.choices(words, k=80)) for _ in range(20)), "one", "ONE", "two words", "", None, "É é"]


def test_groups_of_close_fingerprints(spark, monkeypatch):
    texts = near_copies()
    rows = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)
    prints = [plain_fingerprint(t) for t in texts]
    expected = groups(list(range(len(texts))), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    for paired in (simhash.PAIRED, 1):  # block by block in pairs, and over common neighbours
        monkeypatch.setattr(simhash, "PAIRED", paired)
        found = simhash.near_duplicates(rows.repartition(4)).collect()
        assert {r.doc_id: r.component_id for r in found} == expected
        assert all(r.fingerprint % (1 << 64) == prints[r.doc_id] for r in found)
    kept = simhash.drop_near_duplicates(rows.union(rows.limit(9)))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values())) and kept.columns == rows.columns
    assert simhash.near_duplicates(rows.limit(0)).count() == 0


def test_rows_without_an_id(spark):
    rows = spark.createDataFrame([(None, "a b c d"), (4, "a b c d"), (None, "x y z"), (9, "p q r")], "doc_id long, text string")
    found = simhash.near_duplicates(rows).collect()
    assert sorted((str(r.doc_id), str(r.component_id)) for r in found) == [("4", "4"), ("9", "9"), ("None", "4"), ("None", "None")]
    assert sorted(r.text for r in simhash.drop_near_duplicates(rows).collect()) == ["a b c d", "p q r", "x y z"]


def test_components_of_chains_and_stars(spark):
    dice = random.Random(1)
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(dice.randrange(300, 400), dice.randrange(300, 400)) for _ in range(60)] + [(5, 5)]
    nodes = sorted({n for link in links if link[0] != link[1] for n in link})
    both = {frozenset(link) for link in links}
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.root for r in found} == groups(nodes, lambda a, b: frozenset((a, b)) in both)
    assert len(found) == len(nodes)


def plain_repeats(rows: list[tuple], length: int) -> list[tuple]:
    order = [(float("inf") if i is None else i, (t or "").encode().split()) for i, t in rows]
    first: dict[tuple, float] = {}
    for i, words in order:
        for k in range(len(words) - length + 1):
            window = tuple(words[k : k + length])
            first[window] = min(i, first.get(window, i))
    out = []
    for (doc, _), (i, words) in zip(rows, order):
        lost = {k + j for k in range(len(words) - length + 1) if first[tuple(words[k : k + length])] < i for j in range(length)}
        kept = b" ".join(w for k, w in enumerate(words) if k not in lost)
        out.append((str(doc), len(words), len(lost), hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def test_repeated_passages(spark, monkeypatch):
    dice = random.Random(3)
    words = ["".join(dice.choices("abcé", k=3)) for _ in range(60)]
    passages = [" ".join(dice.choices(words, k=dice.randint(11, 30))) for _ in range(6)]
    texts = [dice.choice([" ", "\n", " "]).join(" ".join(dice.choices(words, k=dice.randint(0, 20))) if dice.random() < 0.5 else dice.choice(passages) for _ in range(dice.randint(1, 8))) for _ in range(80)]
    rows = [*enumerate(texts), (3, texts[3]), (5, texts[9]), (None, texts[2]), (None, texts[2]), (90, "again " * 40), (91, "again " * 14), (92, ""), (93, None)]
    frame = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)
    for size in (repeats.BUCKET_BYTES, 2000):
        monkeypatch.setattr(repeats, "BUCKET_BYTES", size)
        found = repeats.without_repeats(frame.repartition(3)).collect()
        digest = lambda text: hashlib.sha256(b" ".join((text or "").encode().split())).hexdigest()
        assert sorted((str(r.doc_id), r.n_words, r.n_removed, digest(r.text)) for r in found) == plain_repeats(rows, 13)
    assert repeats.without_repeats(frame.limit(0)).count() == 0


def test_texts_without_repeats_are_unchanged(spark):
    text = "  kept\n\n as   it is \t"
    rows = spark.createDataFrame([(1, text), (2, "other")], "doc_id long, text string")
    assert {r.text for r in repeats.without_repeats(rows).collect()} == {text, "other"}


def test_a_bucket_needs_little_more_memory_than_its_windows():
    hashes = np.random.default_rng(4).integers(0, 1 << 63, 1_000_000, np.uint64) * np.uint64(2)
    hashes[-100:] = hashes[:100]  # the last document repeats the first
    ids, digests, counts = np.arange(10_000), np.zeros(10_000, np.uint32), np.full(10_000, 100, np.uint32)
    bucket = pa.table({"bucket": [0], "ids": [ids.tobytes()], "digests": [digests.tobytes()], "counts": [counts.tobytes()], "hashes": [hashes.tobytes()]})
    tracemalloc.start()
    found = repeats.marked(bucket, 1).to_pylist()
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [np.frombuffer(r["ids"], np.int64).tolist() for r in found] == [[9999]]
    assert np.unpackbits(np.frombuffer(found[0]["bits"], np.uint8)).sum() == 100
    assert most < 3 * hashes.nbytes
