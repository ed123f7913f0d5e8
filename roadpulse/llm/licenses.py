"""Recognise licence texts and notices by the digest of their canonical form.

Two copies of a licence differ in case, punctuation, line breaks, spelling and
the copyright line, but say the same. All of that is evened out, and what is left
is hashed. A document, or a line of one, that is a licence as a whole then
meets the known digests in a hash join.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.tables import read_table

_AS_IS = ('THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED '
          "WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR "
          "CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, "
          "NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.")

# Known texts with their SPDX names: whole licences, and the notices by which documents refer to one.
KNOWN_TEXTS = [
    ("MIT", "MIT License\n\nPermission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            'documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights '
            "to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to "
            "whom the Software is furnished to do so, subject to the following conditions:\n\nThe above copyright notice and this "
            "permission notice shall be included in all copies or substantial portions of the Software.\n\n"
            'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE '
            "WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR "
            "COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, "
            "ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."),
    ("ISC", "ISC License\n\nPermission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            f"granted, provided that the above copyright notice and this permission notice appear in all copies.\n\n{_AS_IS}"),
    ("0BSD", "BSD Zero Clause License\n\nPermission to use, copy, modify, and/or distribute this software for any purpose with or without "
             f"fee is hereby granted.\n\n{_AS_IS}"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("LicenseRef-all-rights-reserved", "All rights reserved."),
]

# Headings under which copies of a licence are found; many have none.
TITLES = {"MIT": ["", "The MIT License", "The MIT License (MIT)"], "ISC": ["", "The ISC License"], "0BSD": ["", "Zero-Clause BSD"],
          "BSD-2-Clause": ["", "The 2-Clause BSD License"], "BSD-3-Clause": ["", "The 3-Clause BSD License"]}
TERMS_END = "END OF TERMS AND CONDITIONS"


def _whole_licenses() -> list[tuple[str, str]]:
    """The licences kept as files, also without what follows their terms, and all under their other headings."""
    texts = [(file.stem, file.read_text("utf-8")) for file in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))]
    terms = [(name, text.partition(TERMS_END)[0] + TERMS_END) for name, text in texts if TERMS_END in text]
    titled = [(name, f"{title}\n\n{text.partition('\n\n')[2]}") for name, text in KNOWN_TEXTS[:3] + texts for title in TITLES.get(name, [])]
    return texts + terms + titled


KNOWN_TEXTS += _whole_licenses()

# Spellings that mean the same, as words in lower case without punctuation.
EQUIVALENTS = [("licence", "license"), ("licenced", "licensed"), ("sub license", "sublicense"), ("non infringement", "noninfringement"),
               ("creative commons attribution", "cc by"), ("noncommercial", "nc"), ("non commercial", "nc"), ("sharealike", "sa"),
               ("gnu gpl", "gnu general public license")]

# A line by which someone claims the copyright: it names a year or a holder. Sentences of a licence may begin with the same word.
COPYRIGHT_LINE = (r"(?im)^[ \t]*(?:copyright\b(?=[^\n]*(?:\b\d{4}\b|\(c\)|©|<|\[)|[ \t]+by\b|[ \t]+(?-i:[A-Z][a-z]))|\(c\)|©)[^\n]*$")


def _evened(text: Column) -> Column:
    """The words of ``text`` without case, punctuation, line breaks and differences of spelling."""
    text = F.concat(F.lit(" "), F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    for spelling, usual in EQUIVALENTS:
        text = F.replace(text, F.lit(f" {spelling} "), F.lit(f" {usual} "))
    # "version 2", "v. 2" and "v2" are the same.
    return F.trim(F.replace(F.replace(text, F.lit(" version "), F.lit(" v")), F.lit(" v "), F.lit(" v")))


def canonical(text: Column) -> Column:
    """``text`` without what copies of a licence differ in."""
    return _evened(F.regexp_replace(text, COPYRIGHT_LINE, " "))


def licensed_texts(docs: DataFrame, known: list[tuple[str, str]] = KNOWN_TEXTS) -> DataFrame:
    """Find the documents of ``docs`` (doc_id, text) that are a known licence or have one as a line.

    Returns (doc_id, line, license), a row per finding; line counts from 1 and
    is 0 where the whole document is the licence, however its lines are wrapped.
    Null, empty and blank texts hold none. Repeated rows give a row each; other
    columns are ignored.

    Some licences state a copyright of their own, which is no line by itself once
    the text is wrapped anew. So documents with such a line are looked up with
    and without it.
    """
    part = F.col("part")
    texts = docs.sparkSession.createDataFrame(known, "license string, part string")
    names = (texts.select("license", F.explode(F.array(F.sha2(canonical(part), 256), F.sha2(_evened(part), 256))).alias("digest"))
             .dropDuplicates(["digest"]))
    whole = F.broadcast(names.select(F.col("digest").alias("whole_digest"), F.col("license").alias("whole_license")))
    lines = F.split("text", "\r?\n")
    # A text of one line is a whole document.
    parts = F.concat(F.array("text"), F.when(F.size(lines) > 1, lines).otherwise(F.array().cast("array<string>")))
    found = (docs.select("doc_id", F.posexplode(parts).alias("line", "part")).where(part.rlike(r"\S"))
             .select("doc_id", "line", F.sha2(canonical(part), 256).alias("digest"),
                     F.when((F.col("line") == 0) & part.rlike(COPYRIGHT_LINE), F.sha2(_evened(part), 256)).alias("whole_digest"))
             .join(F.broadcast(names), "digest", "left").join(whole, "whole_digest", "left"))
    return found.select("doc_id", "line", F.coalesce("license", "whole_license").alias("license")).where("license is not null")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licences and licence notices in all documents."""
    return licensed_texts(read_table(spark, root, "documents"))
