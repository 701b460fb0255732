"""Fill-in-the-middle training texts: a text's middle moved to its end.

One full match of the pattern ``(unit)*`` keeps every repetition of its group,
so the ends of the group tell how many units a text has and where both cuts
fall. Hashes of the document's id choose the cuts and the form:

    psm      <P>prefix<S>suffix<M>middle
    spm      <S>suffix<P>prefix<M>middle
    plain    the text as it is
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
ANY_LETTER = r"(?s:.)"
MOVED = 90  # percent of texts that are cut
SUFFIX_FIRST = 20  # percent of these that begin with the suffix
SLICE = 500
ADDED = {"units": T.LongType(), "form": T.StringType(), "prefix_chars": T.LongType(), "middle_chars": T.LongType(), "infill": T.StringType()}


@functools.lru_cache(maxsize=8)
def repeated(unit: str) -> regex.Pattern:
    return regex.compile(f"({unit})*")


def draws(doc_id: int | None, seed: int) -> list[int]:
    """Four numbers below 2**32 that follow from the seed and the document's id."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]


def moved(text: str, numbers: list[int], unit: str = ANY_LETTER) -> tuple[int, str, int | None, int | None, str]:
    """Units, form, letters of prefix and of middle, and the new text."""
    found = repeated(unit).fullmatch(text)
    if found is None:
        raise ValueError(f"the pattern {unit} doesn't cover a whole text")
    ends = found.ends(1)
    first, second, cut, order = numbers
    if not text or cut % 100 >= MOVED or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return len(ends), "plain", None, None, text
    a, b = (ends[k - 1] if k else 0 for k in sorted((first % (len(ends) + 1), second % (len(ends) + 1))))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if order % 100 < SUFFIX_FIRST:
        return len(ends), "spm", a, b - a, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return len(ends), "psm", a, b - a, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def with_infill(docs: DataFrame, seed: int = 1, unit: str = ANY_LETTER, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with the columns units, form, prefix_chars, middle_chars and infill, the new text.

    ``unit`` is a pattern of what is never cut apart, letters unless told
    otherwise; its repetitions must cover every text. Null and empty texts, and
    texts that hold one of the three marks, stay plain; these have no prefix or
    middle. Rows that share an id and a text are cut alike, and rows without an
    id like each other. Columns that have these names already are replaced.
    """
    source = docs.drop(*ADDED)
    at_id, at_text = source.columns.index(id_col), source.columns.index(text_col)
    schema = T.StructType([*source.schema, *[T.StructField(name, kind) for name, kind in ADDED.items()]])
    kinds = [pa.string() if kind == T.StringType() else pa.int64() for kind in ADDED.values()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, SLICE):
                batch = whole.slice(start, SLICE)
                made = [moved(t.as_py() or "", draws(i.as_py(), seed), unit) for i, t in zip(batch.column(at_id), batch.column(at_text))]
                yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, zip(*made), kinds)], names=schema.names)

    return source.mapInArrow(run, schema)


def restored(infill: Column, form: Column) -> Column:
    """The source text, from the new text and its form."""
    part = lambda mark, following: F.split_part(F.split_part(infill, F.lit(mark), F.lit(2)), F.lit(following), F.lit(1))
    middle = F.split_part(infill, F.lit(MIDDLE), F.lit(2))
    return (
        F.when(form == "psm", F.concat(part(PREFIX, SUFFIX), middle, part(SUFFIX, MIDDLE)))
        .when(form == "spm", F.concat(part(PREFIX, MIDDLE), middle, part(SUFFIX, PREFIX)))
        .otherwise(infill)
    )
