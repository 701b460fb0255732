"""Finds benchmark items inside documents, also with small edits.

Texts are compared in lower case, with punctuation and white space as single
spaces. An item is cut into more short pieces than it may have edits, so any
part of a document within the limit still holds some of them unchanged, and at
about the same distances. The hashes of all pieces are looked up at every letter
of a document; where enough pieces of one item meet, the exact edit distance
decides. No item within the limit is missed.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

EDIT_SHARE = 0.1  # edits for each letter of the item
PIECE = 8  # letters in a piece, fewer where an item would have too few pieces
SHARD_BYTES = 16 << 20  # benchmark text that is sent to all tasks at once
SLICE = 1 << 18  # letters of documents that are searched at once

LEAKS = T.ArrayType(T.StructType([T.StructField("item_id", T.LongType()), T.StructField("edits", T.IntegerType())]))
BLANK = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def plain_words(text: str | None) -> list[bytes]:
    return (text or "").lower().encode().translate(BLANK).split()


def plain(text: str | None) -> str:
    return b" ".join(plain_words(text)).decode()


def edit_distance_within(item: str | bytes, text: str | bytes) -> int:
    """The fewest edits that turn the item into some part of the text, by bit-parallel dynamic programming."""
    where: dict[int | str, int] = defaultdict(int)
    for i, letter in enumerate(item):
        where[letter] |= 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    more, less, edits = full, 0, len(item)
    best = edits
    for letter in text:
        same = where.get(letter, 0)
        across = (((same & more) + more) ^ more) | same | less
        up, down = less | (~(across | more) & full), more & across
        edits += bool(up & top) - bool(down & top)
        up, down = (up << 1) & full, (down << 1) & full
        more, less = down | (~((same | less) | up) & full), up & (same | less)
        best = min(best, edits)
    return best


def piece_hashes(text: str, sizes: list[int]) -> Iterator[np.ndarray]:
    """For each size, in rising order, the hashes of the pieces that begin at each letter of the text."""
    letters = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
    hashes, size = letters, 1
    for wanted in sizes:
        while size < wanted:
            hashes = hashes[:-1] * FACTOR + letters[size:]
            size += 1
        yield hashes ^ (hashes >> np.uint64(32))


def spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each index as often as its count says, and the numbers from 0 within each."""
    each = np.repeat(np.arange(len(counts)), counts)
    return each, np.arange(len(each)) - np.repeat(np.cumsum(counts) - counts, counts)


class Pieces:
    """The pieces of one size, in the order of their hashes."""

    def __init__(self, size: int, texts: list[str], items: list[int]):
        self.size = size
        each, nth = spread(np.array([len(texts[k]) // size for k in items]))
        hashes = np.concatenate([next(piece_hashes(texts[k], [size]))[::size] for k in items])
        order = np.argsort(hashes)
        self.hashes, self.items, self.offsets = hashes[order], np.array(items)[each][order], (nth * size)[order]
        self.shift = np.uint64(64 - min(26, max(16, (64 * len(order)).bit_length())))
        self.seen = np.zeros(1 << (64 - int(self.shift)), bool)
        self.seen[self.slots(self.hashes)] = True

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes * FACTOR) >> self.shift

    def found(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where pieces are: the items, and the places where these would begin."""
        at = np.flatnonzero(self.seen[self.slots(hashes)])
        first = np.searchsorted(self.hashes, hashes[at])
        each, nth = spread(np.searchsorted(self.hashes, hashes[at], "right") - first)
        rows = first[each] + nth
        return self.items[rows], at[each] - self.offsets[rows]


class Items:
    """Benchmark items with their pieces."""

    def __init__(self, rows: list[tuple[int, str]], edit_share: float):
        self.ids, self.texts = [i for i, _ in rows], [plain(text) for _, text in rows]
        self.lengths = np.array([len(t) for t in self.texts])
        self.limits = (self.lengths * edit_share).astype(int)
        sizes = np.minimum(PIECE, self.lengths // (self.limits + 1))
        # An edit spoils one piece at most.
        self.unspoilt = self.lengths // sizes - self.limits
        self.pieces = [Pieces(size, self.texts, np.flatnonzero(sizes == size).tolist()) for size in np.unique(sizes).tolist()]

    def places(self, text: str) -> Iterator[tuple[int, int, int]]:
        """Items and parts of the text (begin, end) that hold all their occurrences within the limit."""
        for pieces, hashes in zip(self.pieces, piece_hashes(text, [p.size for p in self.pieces])):
            items, starts = pieces.found(hashes)
            order = np.lexsort((starts, items))
            items, starts = items[order], starts[order]
            # The places that an occurrence's pieces give for its beginning differ by its edits at most.
            last = np.arange(len(items)) + self.unspoilt[items] - 1
            there = np.minimum(last, len(items) - 1)
            met = (last == there) & (items[there] == items) & (starts[there] - starts <= self.limits[items])
            items, starts = items[met], starts[met]
            if len(items):
                begins, ends = starts - self.limits[items], starts + self.lengths[items] + self.limits[items]
                new = np.flatnonzero(np.append(True, (items[1:] != items[:-1]) | (begins[1:] > ends[:-1])))
                yield from zip(items[new].tolist(), np.maximum(0, begins[new]).tolist(), ends[np.append(new[1:], len(items)) - 1].tolist())

    def leaks(self, texts: list[str | None]) -> list[list[dict]]:
        """For each text the items that it holds, with their fewest edits."""
        found: list[dict[int, int]] = [{} for _ in texts]
        texts, begin = [plain(text) for text in texts], 0
        while begin < len(texts):
            end, size = begin + 1, len(texts[begin])
            while end < len(texts) and size + len(texts[end]) < SLICE:
                size += len(texts[end])
                end += 1
            starts = np.cumsum([0, *(len(t) + 1 for t in texts[begin:end])])
            joined = "\n".join(texts[begin:end])
            for k, first, last in self.places(joined):
                item, limit = self.texts[k], int(self.limits[k])
                # A place can reach over several short texts.
                for row in range(int(np.searchsorted(starts, first, "right")) - 1, min(int(np.searchsorted(starts, last)), end - begin)):
                    part = joined[max(first, starts[row]) : min(last, starts[row + 1] - 1)]
                    best = found[begin + row].get(self.ids[k], limit + 1)
                    if best > 0 and len(part) >= len(item) - limit:
                        edits = 0 if item in part else edit_distance_within(item, part)
                        if edits < best:
                            found[begin + row][self.ids[k]] = edits
            begin = end
        return [[{"item_id": i, "edits": n} for i, n in sorted(f.items())] for f in found]


def shards(benchmark: DataFrame, id_col: str, text_col: str, most: int) -> Iterator[list[tuple[int, str]]]:
    """The items that have an id and any letters, in parts of a bounded size."""
    rows = benchmark.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(F.col(id_col).cast("long"), text_col).distinct()
    part, held = [], 0
    for row in rows.toLocalIterator():
        if plain_words(row[1]):
            part.append((row[0], row[1]))
            held += len(row[1])
        if held > most:
            yield part
            part, held = [], 0
    if part:
        yield part


def with_leaks(docs: DataFrame, benchmark: DataFrame, name: str = "leaks", text_col: str = "text", edit_share: float = EDIT_SHARE) -> DataFrame:
    """The documents with an array of the benchmark items they hold: item_id and edits, the fewest found.

    An item counts if some part of the document differs from it by at most
    ``edit_share`` edits a letter, which is below 1. Parts may
    begin and end inside words, as many scripts do not set words apart. Null texts
    hold nothing, and items of punctuation only are left out. The benchmark goes to the tasks in shards of a bounded size, one pass for each.
    """
    if not 0 <= edit_share < 1:
        raise ValueError(f"edit_share is {edit_share}, not from 0 to below 1")
    found = docs.withColumn(name, F.array().cast(LEAKS))
    at = docs.columns.index(text_col)
    for rows in shards(benchmark, "item_id", "text", SHARD_BYTES):
        items = docs.sparkSession.sparkContext.broadcast((rows, edit_share))

        def run(batches: Iterator[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            known = Items(*items.value)
            for batch in batches:
                leaks = [old.as_py() + new for old, new in zip(batch.column(batch.num_columns - 1), known.leaks(batch.column(at).to_pylist()))]
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(leaks, batch.column(batch.num_columns - 1).type)], schema=batch.schema)

        found = found.mapInArrow(run, found.schema)
    return found
