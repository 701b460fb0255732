"""Results of the corpus queries against plain Python over the same tables."""

import hashlib

from tokenizers import Tokenizer

from marketlake.llm import queries
from tests.llm.test_duplicates import groups, plain_fingerprint, plain_repeats


def digest(data: str | bytes) -> str:
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def texts(spark, folder: str) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in queries.read(spark, folder, "documents").collect()}


def test_tokens_equal_those_of_the_library(spark, sf0001):
    library = Tokenizer.from_file(queries.tokenizer_path())
    library.no_padding()
    library.no_truncation()
    expected = []
    for i, text in texts(spark, sf0001).items():
        ids = library.encode(text, add_special_tokens=False).ids
        expected.append((i, len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids, skip_special_tokens=False))))
    assert sorted(map(tuple, queries.bpe_round_trip(spark, sf0001).collect())) == sorted(expected)


def test_groups_of_close_fingerprints(spark, sf0001):
    prints = {i: plain_fingerprint(text) for i, text in texts(spark, sf0001).items()}
    root = groups(sorted(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    found = queries.similar_documents(spark, sf0001).collect()
    assert sorted(map(tuple, found)) == [(i, f"{prints[i]:016x}", root[i]) for i in sorted(prints)]


def test_repeated_passages(spark, sf0001):
    found = queries.repeated_passages(spark, sf0001).collect()
    assert sorted((str(r.doc_id), *r[1:]) for r in found) == plain_repeats(list(texts(spark, sf0001).items()), 13)


def test_archived_pages(spark, sf0001):
    pages = {r.page_id: (r.html or "").encode() for r in queries.read(spark, sf0001, "pages").collect()}
    first = {}
    for i in sorted(pages):
        first.setdefault(pages[i], i)
    expected = []
    for i, payload in sorted(pages.items()):
        repeats = len(payload) >= 100 and first[payload] != i
        expected.append((i, len(payload), digest(payload), "revisit" if repeats else "response", first[payload] if repeats else None))
    found = queries.archived_pages(spark, sf0001)
    assert found.columns == ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    assert sorted(map(tuple, found.collect())) == expected
