"""Byte-level BPE encoding and decoding with content-defined chunk reuse.

A rolling hash cuts each text where its last 16 bytes match a pattern, so texts
that share a passage are cut at the same places inside it. A chunk that several
documents of a task share is encoded once and looked up afterwards. Chunks are
encoded without their neighbours, so the tokens at a cut may differ from those
of the whole text; each cut is repaired by encoding again the stretch around it,
widened on both sides until it begins and ends at token borders of the chunks.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# The split pattern of byte-level BPE tokenizers.
PRETOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

WINDOW = 16
CUT_MASK = np.uint32((1 << 10) - 1)
LEAST_CHUNK = 256
REUSE_BYTES = 48 << 20
SLICE = 500  # rows whose results are held at once


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if visible, else the next from 256 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


@functools.lru_cache(maxsize=2)
def read_encoding(tokenizer: str) -> tiktoken.Encoding:
    """The encoding that a tokenizers JSON file describes.

    Raises ValueError for a file of another kind: the reuse of chunks relies on
    the split pattern, and on ids that follow the order of the merges.
    """
    spec = json.loads(tokenizer)
    model, before = spec["model"], spec.get("pre_tokenizer") or {}
    if model.get("type") != "BPE" or before.get("type") != "ByteLevel" or before.get("add_prefix_space") or spec.get("normalizer"):
        raise ValueError("not a byte-level BPE tokenizer without prefix space and normalizer")
    letters = byte_letters()
    special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    ranks = {bytes(letters[c] for c in piece): i for piece, i in model["vocab"].items() if piece not in special}
    merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError("the ids do not follow the order of the merges")
    return tiktoken.Encoding("byte-level", pat_str=PRETOKEN, mergeable_ranks=ranks, special_tokens=special)


def cut_points(data: bytes) -> list[int]:
    """Places where the content itself, not its position, asks for a cut; 0 and the end included."""
    if len(data) < 2 * LEAST_CHUNK:
        return [0, len(data)]
    raw = np.frombuffer(data, np.uint8)
    rolled = (raw.astype(np.uint32) + np.uint32(1)) * np.uint32(0x9E3779B1)
    factor, span = 0x01000193, 1
    while span < WINDOW:
        rolled[span:] += rolled[:-span] * np.uint32(factor)
        factor, span = factor * factor % (1 << 32), span * 2
    rolled ^= rolled >> np.uint32(15)
    found = np.flatnonzero((rolled[WINDOW - 1 : -1] & CUT_MASK) == 0) + WINDOW
    cuts = [0]
    for at in found[(raw[found] & 0xC0) != 0x80].tolist():  # never inside a character
        if at - cuts[-1] >= LEAST_CHUNK:
            cuts.append(at)
    return [*cuts, len(data)]


class ChunkEncoder:
    """Encodes texts, each distinct chunk once while the store of chunks has room."""

    def __init__(self, encoding: tiktoken.Encoding):
        self.encoding = encoding
        self.width = np.zeros(encoding.n_vocab, np.int64)
        for i in range(encoding.n_vocab):
            try:
                self.width[i] = len(encoding.decode_single_token_bytes(i))
            except KeyError:
                pass
        self.known: dict[bytes, np.ndarray] = {}
        self.held = 0

    def chunk(self, data: bytes) -> np.ndarray:
        ids = self.known.get(data)
        if ids is None:
            ids = self.encoding.encode_to_numpy(data.decode(), allowed_special="all")
            if self.held > REUSE_BYTES:
                self.known.clear()
                self.held = 0
            self.known[data] = ids
            self.held += len(data) + ids.nbytes + 200
        return ids

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of a whole text; a missing text has none."""
        data = (text or "").encode()
        cuts = cut_points(data)
        if len(cuts) == 2:
            return self.chunk(data)
        ids = np.concatenate([self.chunk(data[a:b]) for a, b in zip(cuts, cuts[1:])])
        return self.repair(data, ids, cuts[1:-1])

    def repair(self, data: bytes, ids: np.ndarray, cuts: list[int]) -> np.ndarray:
        """Encode again around each cut, from one agreed token border to the next.

        A space before a visible ASCII character begins a new token whatever
        surrounds it. Where the chunks have a token border there too, the
        tokens beyond it are those of the whole text.
        """
        borders = np.concatenate([[0], np.cumsum(self.width[ids])])

        def agreed(at: int) -> bool:
            return 0x21 <= data[at + 1] <= 0x7E and borders[np.searchsorted(borders, at)] == at

        stretches: list[list[int]] = []
        for cut in cuts:
            left, right = data.rfind(b" ", 0, cut), data.find(b" ", cut, -1)
            while left >= 0 and not agreed(left):
                left = data.rfind(b" ", 0, left)
            while right >= 0 and not agreed(right):
                right = data.find(b" ", right + 1, -1)
            left, right = max(left, 0), right if right >= 0 else len(data)
            if stretches and left < stretches[-1][1]:
                stretches[-1][1] = max(right, stretches[-1][1])
            else:
                stretches.append([left, right])
        parts, done = [], 0
        for left, right in stretches:
            parts += [ids[done : np.searchsorted(borders, left)], self.chunk(data[left:right])]
            done = np.searchsorted(borders, right)
        return np.concatenate([*parts, ids[done:]])

    def decode(self, ids: np.ndarray) -> str:
        return self.encoding.decode_bytes(ids.tolist()).decode(errors="replace")


@functools.lru_cache(maxsize=2)
def chunk_encoder(tokenizer: str) -> ChunkEncoder:
    """One encoder for each Python worker, so that later batches find the chunks of earlier ones."""
    return ChunkEncoder(read_encoding(tokenizer))


def id_lists(rows: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(rows or [np.zeros(0)]).astype(np.int32))


def encode(docs: DataFrame, tokenizer_path: str, text_col: str = "text", ids_col: str = "token_ids", decoded_col: str | None = None) -> DataFrame:
    """The frame with each whole text's token ids, as the tokenizers library gives them without added special tokens.

    Null and empty texts have no ids. With ``decoded_col`` the ids are decoded
    again in the same pass. Columns of these names are replaced. The tokenizer
    file is read where this is called; workers need no access to it.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())
    read_encoding(tokenizer.value)
    added = {ids_col: T.ArrayType(T.IntegerType(), False)} | ({decoded_col: T.StringType()} if decoded_col else {})
    kept = docs.drop(*[c for c in added if c != text_col])
    schema = T.StructType([f for f in kept.schema if f.name not in added] + [T.StructField(name, kind) for name, kind in added.items()])
    at, carried = kept.columns.index(text_col), [i for i, c in enumerate(kept.columns) if c not in added]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = chunk_encoder(tokenizer.value)
        for whole in batches:
            for start in range(0, whole.num_rows, SLICE):
                batch = whole.slice(start, SLICE)
                rows = [encoder.encode(text.as_py()) for text in batch.column(at)]
                new = [id_lists(rows)] + ([pa.array([encoder.decode(r) for r in rows], pa.string())] if decoded_col else [])
                yield pa.RecordBatch.from_arrays([*[batch.column(i) for i in carried], *new], names=schema.names)

    return kept.mapInArrow(run, schema)


def decode(rows: DataFrame, tokenizer_path: str, ids_col: str = "token_ids", text_col: str = "decoded") -> DataFrame:
    """The frame with the text of each row's token ids; null ids give an empty text."""
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = rows.sparkSession.sparkContext.broadcast(file.read())
    kept = rows.drop(text_col)
    schema = T.StructType([*kept.schema, T.StructField(text_col, T.StringType())])
    at = kept.columns.index(ids_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = chunk_encoder(tokenizer.value)
        for batch in batches:
            texts = [encoder.decode(np.array(ids.as_py() or [], np.uint32)) for ids in batch.column(at)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=schema.names)

    return kept.mapInArrow(run, schema)
