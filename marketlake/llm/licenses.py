"""Finds known licence texts and notices by the digest of their canonical form.

A text is brought to one form: lower case, without punctuation and copyright
lines, and with one spelling for words and names that are written in several
ways. Its digest is then looked up among those of the known texts. Whole
documents are looked up, and each of their lines as a notice of its own. In
whole documents it doesn't matter where lines are broken and whom a licence
names as the owner.
"""

from __future__ import annotations

import re
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

# Licence names and how notices call them.
NAMES = {
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0 License"],
    "GPL-1.0": ["GNU General Public License, version 1", "GNU GPL v1"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU GPL v2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU GPL v3"],
    "LGPL-2.0": ["GNU Library General Public License, version 2", "GNU LGPL v2"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "GNU LGPL v2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "GNU LGPL v3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "GNU AGPL v3"],
    "GFDL-1.2": ["GNU Free Documentation License, version 1.2", "GNU FDL v1.2"],
    "GFDL-1.3": ["GNU Free Documentation License, version 1.3", "GNU FDL v1.3"],
    "MPL-1.1": ["Mozilla Public License, version 1.1", "MPL 1.1"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "MPL 2.0"],
    "Artistic-1.0-Perl": ["Artistic License", "Artistic License 1.0"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "CC0-1.0": ["CC0 1.0"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0"],
}

# Licences whose texts don't say their names; copies often begin with them.
UNTITLED = ["MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause"]

# How a notice begins before the licence's name.
OPENINGS = [
    "", "Licensed under ", "Released under ", "Distributed under ", "Available under ", "Published under ",
    "This work is licensed under ", "This software is licensed under ", "This project is licensed under ",
    "This program is licensed under ", "This file is licensed under ", "This text is licensed under ",
]

# Words written apart or together, and what names of licences are written with or without; for lower-case text without punctuation.
APART = r"\b(sub|non|share) (?=licen[cs]e|infringement|commercial|alike)"
OPTIONAL = r"\b(?:version (?=\d)|v(?=\d)|terms of |the (?=terms of|apache|mit|isc|gnu|mozilla|bsd|cc|creative|mpl))|(?<=\d) 0\b"
COPYRIGHT = r"^(?:(?:copyright|c) (?:c )?(?:\d{4}|by)\b|all rights reserved$|copyright (?:c )?\p{L}+(?: \p{L}+){0,3} \d{4})"

# What copies of a licence have or lack, such as owners' names and the publisher's address; for lines in their one form that are joined.
LICENSE_WORDS = ["licens", "permission", "redistribution"]
LOOSE = (
    r"(?<=neither the name of ).{1,200}?(?= nor the names )|(?<=provided by ).{1,200}?(?= as is )|(?<=in no event shall ).{1,200}?(?= be liable )"
    r"|(?<=\b(?:sub|non|share)) (?=licen[cs]e|infringement|commercial|alike)|\b(?:the|terms|of|version|v|https?|fsf org|everyone is permitted .{1,120}? not allowed|5[19] (?:franklin|temple) .{1,60}? usa)\b ?|[“”‘’•] ?"
)


def canonical(text: Column) -> Column:
    """A line in its one form; a copyright line is empty."""
    plain = F.regexp_replace(F.regexp_replace(F.lower(text), r"[\p{Punct}\s©]+", " "), APART, "$1")
    plain = F.replace(F.replace(plain, F.lit("licence"), F.lit("license")), F.lit("copyright owner"), F.lit("copyright holder"))
    plain = F.trim(F.regexp_replace(plain, OPTIONAL, ""))
    return F.regexp_replace(plain, COPYRIGHT + ".*", "")


def canonical_lines(text: Column) -> Column:
    return F.filter(F.transform(F.split(text, r"[\r\n]+"), canonical), lambda line: line != "")


def whole_text(lines: Column) -> Column:
    """Canonical lines as one text, the same wherever they were broken."""
    joined = F.array_join(lines, " ")
    legal = F.lit(False)
    for word in LICENSE_WORDS:
        legal |= joined.contains(word)
    return F.when(legal, F.regexp_replace(joined, LOOSE, "")).otherwise(joined)


def full_texts() -> dict[str, list[str]]:
    """The licences' full texts, each also without the advice on its use and the numbers of its points."""
    texts = {"MIT": [MIT, "The MIT License (MIT)\n" + MIT], "ISC": [ISC]}
    for file in (files("marketlake.llm") / "license_texts").iterdir():
        text = file.read_text(encoding="utf-8")
        texts[file.name.removesuffix(".txt")] = [text, re.sub(r"(?s)(?<=END OF TERMS AND CONDITIONS).*", "", text)]
    for name in UNTITLED:
        texts[name] += [re.sub(r"(?m)^\s*\d\. +", "", text) for text in texts[name]]
        texts[name] += [f"{called}\n{text}" for called in NAMES[name] for text in texts[name]]
    return texts


def known_licenses(spark: SparkSession, texts: dict[str, list[str]] | None = None) -> DataFrame:
    """Digests and licence names of the known texts: given ones, or the full texts and notices listed here."""
    if texts is None:
        texts = {name: [start + called for called in ways for start in OPENINGS] for name, ways in NAMES.items()}
        for name, full in full_texts().items():
            texts[name] += full
    rows = spark.createDataFrame([(name, text) for name, ways in texts.items() for text in ways], "license string, text string").select("license", canonical_lines(F.col("text")).alias("lines"))
    forms = F.array(F.array_join("lines", " "), whole_text(F.col("lines")))
    return rows.select(F.explode(forms).alias("form"), "license").select(F.sha2("form", 256).alias("known"), "license").distinct()


def find_licenses(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """A row for each document and known licence in it: id, license, whole_text and n_lines.

    ``whole_text`` says that the document is that licence and nothing else,
    ``n_lines`` how many of its lines are notices of it. Null and empty texts
    hold none. Rows that share an id count together.
    """
    rows = docs.select(F.col(id_col), canonical_lines(F.col(text_col)).alias("lines")).where(F.size("lines") > 0)
    digest = lambda text: F.sha2(text, 256)
    whole = F.array(F.struct(F.lit(True).alias("whole"), digest(whole_text(F.col("lines"))).alias("known")))
    each = F.transform("lines", lambda line: F.struct(F.lit(False).alias("whole"), digest(line).alias("known")))
    looked_up = rows.select(id_col, F.explode(F.concat(whole, each)).alias("unit")).select(id_col, "unit.*").join(F.broadcast(known), "known")
    return looked_up.groupBy(id_col, "license").agg(F.max("whole").alias("whole_text"), F.count(F.when(~F.col("whole"), 1)).alias("n_lines"))
