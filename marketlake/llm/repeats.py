"""Removes passages that an earlier document already has.

Every run of 13 consecutive words is reduced to a 64-bit hash and dealt to a
bucket by a second hash, packed as arrays. A bucket sees all documents that
share one of its windows, finds the smallest document id of each, and sends
back one bit for each window: whether an earlier document has it too. The bits
are gathered by document and meet the texts again, and the words under marked
windows are cut out.

The work grows in proportion to the corpus. Sending the automata of all its
parts past every document would grow with its square.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.llm.frames import input_bytes, spare_name, text_digest

WORDS = 13
BUCKET_BYTES = 24 << 20  # text whose windows meet in one bucket
SLICE = 2000
KNOWN_WORDS = 300_000
PACKED = {"ids": np.int64, "digests": np.uint32, "counts": np.uint32, "hashes": np.uint64}
MARKED = pa.schema([("shard", pa.int32()), ("bucket", pa.int32()), *[(n, pa.binary()) for n in ("ids", "digests", "counts", "bits")]])
LAST = np.iinfo(np.int64).max
WORD = re.compile(rb"[^\x20\x09-\x0D]+")


class WordHashes(dict):
    """Remembers the hashes of words already met."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > KNOWN_WORDS:
            self.clear()
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found


def windows(words: list[bytes], known: WordHashes, length: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and bucket of each window of consecutive words."""
    count = len(words) - length + 1
    if count < 1:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint16)
    each = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    first, second = np.zeros(count, np.uint64), np.zeros(count, np.uint64)
    for k in range(length):
        first = first * np.uint64(0x9E3779B97F4A7C15) + each[k : k + count]
        second = (second ^ (each[k : k + count] >> np.uint64(7))) * np.uint64(0xD6E8FEB86659FD93)
    return first, ((second >> np.uint64(32)) % np.uint64(buckets)).astype(np.uint32)


def identity(id_col: str, text_col: str) -> list[Column]:
    """The id, or the largest number for a missing one, and what tells apart rows that share it."""
    return [F.coalesce(F.col(id_col).cast("long"), F.lit(LAST)), text_digest(text_col).bitwiseAND(F.lit(0xFFFFFFFF))]


def dealt(rows: DataFrame, length: int, buckets: int) -> DataFrame:
    """The windows of documents (id, digest, text), packed by bucket: for each document its id, digest and number of windows, then all hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for whole in batches:
            for start in range(0, whole.num_rows, SLICE):
                batch = whole.slice(start, SLICE)
                ids, digests, texts = batch.column(0).to_numpy(), batch.column(1).to_numpy().astype(np.uint32), batch.column(2).to_pylist()
                found = [windows((t or "").encode().split(), known, length, buckets) for t in texts]
                hashes, bucket = (np.concatenate(x) for x in zip(*found))
                owner = np.repeat(np.arange(len(texts)), [len(h) for h, _ in found])
                order = np.argsort(bucket, kind="stable")
                hashes, bucket, owner = hashes[order], bucket[order], owner[order]
                if not len(hashes):
                    continue
                runs = np.flatnonzero(np.concatenate([[True], (bucket[1:] != bucket[:-1]) | (owner[1:] != owner[:-1])]))
                counts = np.diff([*runs, len(hashes)]).astype(np.uint32)
                out = []
                for b in np.unique(bucket).tolist():
                    a, z = np.searchsorted(bucket, [b, b + 1])
                    i, j = np.searchsorted(runs, [a, z])
                    who = owner[runs[i:j]]
                    out.append((b, ids[who].tobytes(), digests[who].tobytes(), counts[i:j].tobytes(), hashes[a:z].tobytes()))
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), [pa.int32(), *[pa.binary()] * 4])], names=["bucket", "ids", "digests", "counts", "hashes"])

    return rows.mapInArrow(run, "bucket int, ids binary, digests binary, counts binary, hashes binary")


def marked(bucket: pa.Table, shards: int) -> pa.Table:
    """One bit for each window of a bucket: whether a document with a smaller id has it too.

    Documents without such a window are left out. The others are packed by
    shard, as they came: ids, digests, numbers of windows, then all bits, each
    document's beginning with a new byte. Windows are sorted a sixteenth at a
    time, since sorting takes several times the memory of what it sorts.
    """
    ids, digests, counts, hashes = (unpacked(bucket[n], k) for n, k in PACKED.items())
    owner = np.repeat(np.unique(ids, return_inverse=True)[1].astype(np.uint32), counts)
    part = hashes.view(np.uint8)[7::8] >> 4  # the highest four bits
    later = np.zeros(len(hashes), bool)
    for k in range(16):
        order = np.flatnonzero(part == k)
        order = order[np.argsort(hashes[order])]
        if not len(order):
            continue
        ranked, owners = hashes[order], owner[order]
        group = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
        later[order] = owners > np.repeat(np.minimum.reduceat(owners, group), np.diff([*group, len(ranked)]))
    ends = np.cumsum(counts.astype(np.int64))
    starts = ends - counts
    some = np.flatnonzero(np.logical_or.reduceat(later, starts))
    shard, out = (ids[some].view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)) % np.uint64(shards), []
    for k in np.unique(shard).tolist():
        own = some[shard == k]
        bits = b"".join(np.packbits(later[a:z]).tobytes() for a, z in zip(starts[own].tolist(), ends[own].tolist()))
        out.append((k, bucket["bucket"][0].as_py(), ids[own].tobytes(), digests[own].tobytes(), counts[own].tobytes(), bits))
    return pa.Table.from_arrays([pa.array([row[i] for row in out], f.type) for i, f in enumerate(MARKED)], schema=MARKED)


def gathered(shard: pd.DataFrame) -> pd.DataFrame:
    """The bits of each document of a shard: for each bucket its number in four bytes, then the bits."""
    found: dict[tuple[int, int], dict[int, bytes]] = {}
    for row in shard.sort_values("bucket").itertuples(index=False):
        sizes, at = (np.frombuffer(row.counts, np.uint32).astype(np.int64) + 7) // 8, 0
        for key, size in zip(zip(np.frombuffer(row.ids, np.int64).tolist(), np.frombuffer(row.digests, np.uint32).tolist()), sizes.tolist()):
            found.setdefault(key, {})[row.bucket] = row.bits[at : at + size]  # rows repeated whole have the same bits
            at += size
    marks = [b"".join(int(b).to_bytes(4, "little") + bits for b, bits in own.items()) for own in found.values()]
    return pd.DataFrame({"id": [i for i, _ in found], "digest": [d for _, d in found], "marks": marks})


def unpacked(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.concatenate([np.frombuffer(value.as_buffer(), kind) for value in column])


def lost_words(marks: bytes, bucket: np.ndarray, words: int, length: int) -> np.ndarray:
    """Which words lie under a marked window."""
    covered, at = np.zeros(words + 1, np.int64), 0
    while at < len(marks):
        own = np.flatnonzero(bucket == int.from_bytes(marks[at : at + 4], "little"))
        size = (len(own) + 7) // 8
        hit = own[np.unpackbits(np.frombuffer(marks, np.uint8, size, at + 4), count=len(own)).astype(bool)]
        covered[hit] += 1
        covered[hit + length] -= 1
        at += 4 + size
    return np.cumsum(covered)[:-1] > 0


def without_repeats(docs: DataFrame, length: int = WORDS, id_col: str = "doc_id", text_col: str = "text", words_col: str = "n_words", removed_col: str = "n_removed") -> DataFrame:
    """The documents with repeated passages cut from their texts, and how many words they had and lost.

    A word goes if it lies in a window of ``length`` words that also starts in a
    document with a smaller id. Words are runs of anything but ASCII white
    space; what stands between kept words stays, and a text that loses nothing
    is unchanged. Rows without an id count as later than all others. A null
    text has no words and stays null. Columns named like the two counts are
    replaced.
    """
    names = [spare_name(docs, n) for n in ("mark_id", "mark_digest", "marks")]
    rows = docs.select(*[c.alias(n) for c, n in zip(identity(id_col, text_col), names)], F.col(text_col).alias("text"))
    buckets = max(1, -(-input_bytes(rows, "text") // BUCKET_BYTES))
    found = dealt(rows, length, buckets).groupBy("bucket").applyInArrow(lambda b: marked(b, buckets), "shard int, bucket int, ids binary, digests binary, counts binary, bits binary")
    marks = found.groupBy("shard").applyInPandas(gathered, "id long, digest long, marks binary").toDF(*names)
    kept = docs.drop(words_col, removed_col)
    met = kept.withColumns(dict(zip(names, identity(id_col, text_col)))).join(marks, names[:2], "left").select(*kept.columns, names[2])
    return cut(met, length, buckets, text_col, words_col, removed_col)


def cut(docs: DataFrame, length: int, buckets: int, text_col: str, words_col: str, removed_col: str) -> DataFrame:
    """The documents, whose last column holds the marked windows, without the words under these."""
    counts = [T.StructField(words_col, T.LongType()), T.StructField(removed_col, T.LongType())]
    schema = T.StructType([*docs.schema[:-1], *counts])
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for whole in batches:
            for start in range(0, whole.num_rows, SLICE):
                batch = whole.slice(start, SLICE)
                texts, total, gone = batch.column(at).to_pylist(), [], []
                for i, marks in enumerate(batch.column(batch.num_columns - 1).to_pylist()):
                    data = (texts[i] or "").encode()
                    words = data.split()
                    total.append(len(words))
                    gone.append(0)
                    if marks:
                        _, bucket = windows(words, known, length, buckets)
                        lost = lost_words(marks, bucket, len(words), length)
                        gone[-1] = int(lost.sum())
                        texts[i] = without(data, lost)
                columns = [pa.array(texts, c.type) if k == at else c for k, c in enumerate(batch.columns[:-1])]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(total, pa.int64()), pa.array(gone, pa.int64())], names=schema.names)

    return docs.mapInArrow(run, schema)


def without(data: bytes, lost: np.ndarray) -> str:
    """The text without the marked words and the white space after them."""
    starts = [m.start() for m in WORD.finditer(data)] + [len(data)]
    turns = np.flatnonzero(np.diff(np.concatenate([[True], lost, [True]]))).tolist()
    kept = [data[: starts[0]]] + [data[starts[a] : starts[b]] for a, b in zip(turns[::2], turns[1::2])]
    return b"".join(kept).decode()
