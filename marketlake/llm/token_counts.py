"""Token counts under a unigram model, scored once per shared prefix.

The distinct words of a batch go into a trie. A unigram tokenizer's forward
pass over a word depends only on what precedes each position, so words that
begin alike share it: the best score and its number of tokens are worked out
once for each node of the trie, level by level, and stored for the words that
end there.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from marketlake.llm.bpe import byte_letters

SLICE = 2000  # documents whose words share one trie
LONG = 200  # bytes; few words share so much, so longer ones are scored one by one


class PieceTrie:
    """Vocabulary pieces as a trie of numbered nodes, 0 the root.

    A piece's log probability follows its rank, as word frequencies do:
    the negative logarithm of its place in the vocabulary.
    """

    def __init__(self, pieces: dict[bytes, int]):
        step: dict[int, int] = {}
        ends: dict[int, float] = {}
        for piece, rank in pieces.items():
            node = 0
            for byte in piece:
                node = step.setdefault(node * 256 + byte, len(step) + 1)
            ends[node] = -float(np.log(rank + 2))
        self.next, self.ends = step, ends
        self.keys = np.array(sorted(step), np.int64)
        self.nodes = np.array([step[k] for k in self.keys.tolist()], np.int64)
        self.score = np.full(len(step) + 1, -np.inf)
        self.score[list(ends)] = list(ends.values())

    def step(self, nodes: np.ndarray, byte: np.ndarray) -> np.ndarray:
        """The next node of each, or -1."""
        keys = nodes * 256 + byte
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.nodes[at], -1)


@functools.lru_cache(maxsize=2)
def read_pieces(tokenizer: str) -> PieceTrie:
    spec = json.loads(tokenizer)
    letters, special = byte_letters(), {t["content"] for t in spec.get("added_tokens", [])}
    return PieceTrie({bytes(letters[c] for c in piece): i for piece, i in spec["model"]["vocab"].items() if piece not in special})


def best_counts(words: list[bytes], pieces: PieceTrie) -> list[int]:
    """For each distinct word, the number of pieces in its most probable split; among equals, the fewest."""
    if not words:
        return []
    size = np.array([len(w) for w in words])
    start = np.cumsum(size) - size
    text = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
    result = np.zeros(len(words), np.int64)
    alive, node = np.flatnonzero(size > 0), np.zeros(int((size > 0).sum()), np.int64)
    best, count = np.zeros(1), np.zeros(1, np.int64)
    # Pieces begun at an earlier node and not yet ended: the trie node they reached, where in the vocabulary, score and tokens before them.
    at, piece, before, tokens = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64))
    depth = 0
    while len(alive):
        key, child = np.unique(node * 256 + text[start[alive] + depth], return_inverse=True)
        parent, byte = key >> 8, key & 255
        at, piece = np.concatenate([at, np.arange(len(best))]), np.concatenate([piece, np.zeros(len(best), np.int64)])
        before, tokens = np.concatenate([before, best]), np.concatenate([tokens, count])
        order = np.argsort(at, kind="stable")
        first, many = np.searchsorted(at[order], parent), np.bincount(at, minlength=len(best))[parent]
        to = np.repeat(np.arange(len(key)), many)
        source = order[np.repeat(first - np.cumsum(many) + many, many) + np.arange(many.sum())]
        reached = pieces.step(piece[source], byte[to])
        source, to, reached = source[reached >= 0], to[reached >= 0], reached[reached >= 0]
        at, piece, before, tokens = to, reached, before[source], tokens[source]
        ended = np.flatnonzero(pieces.score[piece] > -np.inf)
        total = before[ended] + pieces.score[piece[ended]]
        rank = np.lexsort([tokens[ended], -total, at[ended]])
        chosen = ended[rank[np.unique(at[ended][rank], return_index=True)[1]]]
        best, count = np.full(len(key), -np.inf), np.zeros(len(key), np.int64)
        best[at[chosen]], count[at[chosen]] = before[chosen] + pieces.score[piece[chosen]], tokens[chosen] + 1
        depth += 1
        over = size[alive] == depth
        result[alive[over]] = count[child[over]]
        alive, node = alive[~over], child[~over]
    return result.tolist()


def best_count(word: bytes, pieces: PieceTrie) -> int:
    """The same number for a single word, in time that grows with its length."""
    best = [(0.0, 0)] + [(-np.inf, 0)] * len(word)  # score and, negative, tokens of what precedes each byte
    for start, (score, tokens) in enumerate(best):
        node = 0
        for end in range(start, len(word)):
            node = pieces.next.get(node * 256 + word[end])
            if node is None:
                break
            if node in pieces.ends:
                best[end + 1] = max(best[end + 1], (score + pieces.ends[node], tokens - 1))
    return -best[-1][1]


def count_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Words and unigram tokens of each whole text.

    A word is a run of bytes other than ASCII white space, with one space before
    it. Null and empty texts have none. One row per input row; other columns
    are left out.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())
    schema = T.StructType([docs.schema[id_col], T.StructField("n_words", T.LongType()), T.StructField("n_tokens", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = read_pieces(tokenizer.value)
        for whole in batches:
            for begin in range(0, whole.num_rows, SLICE):
                batch = whole.slice(begin, SLICE)
                texts = [(t.as_py() or "").encode().split() for t in batch.column(1)]
                distinct = sorted(set(chain.from_iterable(texts)))
                short = [w for w in distinct if len(w) <= LONG]
                tokens = dict(zip(short, best_counts([b" " + w for w in short], pieces)))
                tokens |= {w: best_count(b" " + w, pieces) for w in distinct if len(w) > LONG}
                totals = [sum(map(tokens.__getitem__, words)) for words in texts]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(map(len, texts), pa.int64()), pa.array(totals, pa.int64())], names=schema.names)

    return docs.select(id_col, text_col).mapInArrow(run, schema)
