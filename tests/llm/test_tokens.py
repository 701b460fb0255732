"""Tokenization against the tokenizers library, and unigram counts against a plain search."""

import json
import math
import os
import random

import pytest
from tokenizers import Tokenizer

from marketlake.llm import bpe, token_counts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def odd_texts() -> list[str]:
    """Made-up strings of the pieces that a cut can fall between."""
    dice = random.Random(5)
    parts = ["a", "b ", " ", "\n", "  ", "é", "　", "'s", "1", "<|endoftext|>", "x.", "漢", "<|endof", " !", "word", " The", "\r\n", "\U0001f600"]
    texts = ["".join(dice.choices(parts, k=size)) for size in (1, 5, 300, 2000, 6000) for _ in range(8)]
    return [*texts, "", "a" * 4000, " " * 4000 + "b", "漢字" * 2000, ("the same words again and again " * 40 + "\n") * 5]


def test_chunks_give_the_tokens_of_the_whole_text(spark):
    texts = odd_texts()
    shared = texts[-1]
    texts += [t + shared for t in texts[:20]]
    rows = spark.createDataFrame([(i, t, i, "x") for i, t in enumerate([*texts, None])], "doc_id long, text string, token_ids int, Decoded string").repartition(3)
    found = {r.doc_id: r for r in bpe.encode(rows, PATH, decoded_col="decoded").collect()}
    library = Tokenizer.from_file(PATH)
    for i, text in enumerate(texts):
        assert found[i].token_ids == library.encode(text, add_special_tokens=False).ids
        assert found[i]["decoded"] == text
    assert found[len(texts)].token_ids == []
    again = bpe.decode(bpe.encode(rows, PATH), PATH, text_col="back").where("text is not null")
    assert all(r.text == r.back for r in again.collect())
    assert bpe.encode(rows.limit(0), PATH).count() == 0


def test_other_tokenizers_are_refused():
    with pytest.raises(ValueError):
        bpe.read_encoding(json.dumps({"model": {"type": "WordPiece"}}))


def test_counts_are_those_of_the_most_probable_split(spark):
    with open(PATH, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    letters = bpe.byte_letters()
    cost = {bytes(letters[c] for c in piece): math.log(i + 2) for piece, i in vocabulary.items() if piece != "<|endoftext|>"}

    def pieces(word: bytes) -> int:
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            best.append(min((best[a][0] + cost[word[a:end]], best[a][1] + 1) for a in range(end) if word[a:end] in cost))
        return best[-1][1]

    texts = ["the theme of these themes", "été  étés\nété", "", None, "zzzzzzzzqx" * 30, "a", "internationalization international"]
    rows = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    found = {r.doc_id: (r.n_words, r.n_tokens) for r in token_counts.count_tokens(rows, PATH).collect()}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        assert found[i] == (len(words), sum(pieces(b" " + w) for w in words))
    assert token_counts.count_tokens(rows.limit(0), PATH).count() == 0
    # Words on both sides of the length from which they are scored one by one, and a very long one.
    words = [b" " + b"qxinternational" * n for n in (1, 12, 13, 14, 20)]
    known = token_counts.read_pieces(open(PATH, encoding="utf-8").read())
    assert [token_counts.best_count(w, known) for w in words] == token_counts.best_counts(words, known) == [pieces(w) for w in words]
    assert token_counts.best_count(b"word" * 100_000, known) == 100_000 * pieces(b"word")
