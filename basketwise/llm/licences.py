"""Licence texts in documents, found by the digest of their canonical form.

The canonical form has no case, punctuation, line breaks or copyright lines and
one spelling of words that are spelt in several ways. Two texts that differ
only in those have the same digest, so that whole texts are compared by a hash
join. A document is looked up as a whole and by each of its lines, because
notices and unwrapped licences stand on a line of their own.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spellings that count as equal.
SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "non commercial": "noncommercial",
    "merchantibility": "merchantability",
    "organisation": "organization",
    "authorised": "authorized",
    "acknowledgement": "acknowledgment",
    "https": "http",
}

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""
_ISC_END = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_NAME = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."""
_BSD_END = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

#: Long licences, whole, each in a file of its name.
TEXTS = Path(__file__).parent / "licence_texts"
#: Many copies of a licence end here, without the advice on how to apply it.
_END = "END OF TERMS AND CONDITIONS"

#: (licence, text): short licences, whole, and the notices that name one.
KNOWN = [
    ("MIT", _MIT),
    ("MIT", "MIT License\n" + _MIT),
    ("MIT", "The MIT License\n" + _MIT),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("ISC", f"{_ISC}\n{_ISC_END}"),
    ("ISC", f"ISC License\n{_ISC}\n{_ISC_END}"),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.\n" + _ISC_END),
    ("BSD-2-Clause", f"{_BSD}\n{_BSD_END}"),
    ("BSD-2-Clause", f"BSD 2-Clause License\n{_BSD}\n{_BSD_END}"),
    ("BSD-3-Clause", f"{_BSD}\n{_BSD_NAME}\n{_BSD_END}"),
    ("BSD-3-Clause", f"BSD 3-Clause License\n{_BSD}\n{_BSD_NAME}\n{_BSD_END}"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
]


def known_licences(spark: SparkSession) -> DataFrame:
    """The table (licence, text) of KNOWN and the files in TEXTS."""
    texts = [(path.stem, path.read_text("utf-8")) for path in sorted(TEXTS.glob("*.txt"))]
    short = [(licence, text[: text.index(_END) + len(_END)]) for licence, text in texts if _END in text]
    return spark.createDataFrame(KNOWN + texts + short, "licence string, text string")

#: A copyright line, not a line of a wrapped sentence on copyright.
_COPYRIGHT = r"^copyright (?!(license|notice|holder|owner|law|statement|interest|disclaimer|treat|protection)|(on|and|or|in|to|under|for) )|^(c|©) [0-9]{4}"


def _lines(text: Column) -> Column:
    """The canonical lines of a text, without empty and copyright lines."""
    words = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\n]+", " ")
    # Spaces on both sides of every line let each word be replaced as a whole.
    words = F.concat(F.lit(" "), F.replace(words, F.lit("\n"), F.lit(" \n ")), F.lit(" "))
    for spelt, canonical in SPELLINGS.items():
        words = F.replace(words, F.lit(f" {spelt} "), F.lit(f" {canonical} "))
    lines = F.transform(F.split(words, "\n"), lambda line: F.trim(line))
    return F.filter(lines, lambda line: (line != "") & ~line.rlike(_COPYRIGHT))


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def licences(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """(doc_id, licence, whole_text): one row for each licence a document holds.

    ``whole_text`` tells whether the document is the licence and nothing else.
    ``known`` (licence, text) replaces the listed licences. Null and empty texts
    and rows without a doc_id hold none; repeated rows are reported once.
    """
    known = known_licences(docs.sparkSession) if known is None else known
    digests = (
        known.select(F.col("licence").cast("string").alias("licence"), F.array_join(_lines(F.col("text")), " ").alias("text"))
        .filter("text <> ''")
        .select("licence", _digest(F.col("text")).alias("digest"))
        .distinct()
    )
    lines = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), _lines(F.col("text").cast("string")).alias("lines")).filter("doc_id IS NOT NULL AND size(lines) > 0")
    whole = F.struct(_digest(F.array_join("lines", " ")).alias("digest"), F.lit(True).alias("whole"))
    each = F.transform(F.array_distinct("lines"), lambda line: F.struct(_digest(line).alias("digest"), F.lit(False).alias("whole")))
    return (
        lines.select("doc_id", F.explode(F.concat(F.array(whole), each)).alias("text"))
        .select("doc_id", "text.*")
        .join(digests, "digest")
        .groupBy("doc_id", "licence")
        .agg(F.max("whole").alias("whole_text"))
    )
