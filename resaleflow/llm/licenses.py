"""Recognises licence texts by a digest of their canonical form.

Canonical texts have no title, copyright lines, case, punctuation or line breaks, and one spelling
for words that are written in several ways. Entire texts are looked up, so a licence with another
condition in it is not taken for the known one. The same lookup applies to a document's single
lines, where licence notices stand.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

#: Usual one-line notices, beside the full texts in the folder license_texts.
NOTICES = {
    "MIT License": "MIT",
    "The MIT License": "MIT",
    "The MIT License (MIT)": "MIT",
    "ISC License": "ISC",
    "BSD 2-Clause License": "BSD-2-Clause",
    "BSD 3-Clause License": "BSD-3-Clause",
    "Released under the MIT License.": "MIT",
    "Licensed under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "SPDX-License-Identifier: Apache-2.0": "Apache-2.0",
    "SPDX-License-Identifier: MIT": "MIT",
    "Licensed under CC BY 4.0.": "CC-BY-4.0",
    "Licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
}
#: Spellings that mean the same, as pairs of whole words.
SPELLINGS = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "sublicence": "sublicense", "v": "version",
    "acknowledgement": "acknowledgment", "non infringement": "noninfringement", "copyright holder": "copyright owner",
    "copyright holders": "copyright owner", "copyright owners": "copyright owner", "regents": "copyright owner", "https": "http",
    "1 redistributions": "redistributions", "2 redistributions": "redistributions", "3 neither the name": "neither the name",
}  # fmt: off
#: Some licences have a paragraph (c), which is no copyright line.
_COPYRIGHT_LINE = (
    r"(?im)^[^\p{L}\p{N}\n]*(copyright[ \t]*(\(c\)|©|[\[<{\d]).*|\(c\)(?![ \t]*(you must|under patent)).*|©.*"
    r"|all rights reserved[^\p{L}\p{N}\n]*)$"
)
#: A first line of nothing but such words, if more text follows.
_TITLE = (
    r"(?i)\A[^\p{L}\p{N}]*((the|mit|expat|isc|zlib|libpng|bsd|new|revised|simplified|modified|or|2|3|two|three|clause|licen[cs]e)\b"
    r"[^\p{L}\p{N}\n]*){1,12}\n(?=\s*\S)"
)
#: Who published the GNU licences and where, which changed over the years, and the example of a copyright line in them.
_PUBLISHER = (
    r"(( \d{4})+( free software foundation)?( inc)?| free software foundation inc| inc)( http fsf org)?(?= (51 franklin|59 temple|675 mass|everyone is) )"
    r"| (51 franklin|59 temple|675 mass)[\p{L}\p{N} ]{1,60}? usa(?= )| copyright c year name of author(?= )"
)
_ENDORSERS = r" neither the names? of [\p{L}\p{N} ]{1,100}? nor the names of (its|any|their) contributors(?= )"


def canonical(text: Column) -> Column:
    """The text in lower case, without title, copyright lines and punctuation, with single blanks and one spelling for each word."""
    terms = F.regexp_replace(F.regexp_replace(text, _COPYRIGHT_LINE, ""), _TITLE, "")
    words = F.regexp_replace(F.lower(terms), r"[^\p{L}\p{N}]+", " ")
    words = F.concat(F.lit(" "), words, F.lit(" "))
    for written, meant in SPELLINGS.items():
        words = F.replace(words, F.lit(f" {written} "), F.lit(f" {meant} "))
    words = F.regexp_replace(words, _ENDORSERS, " neither the name nor the names of its contributors")
    return F.trim(F.regexp_replace(words, _PUBLISHER, ""))


def known_licenses(spark: SparkSession) -> DataFrame:
    """license and text of the licences and notices that come with this library.

    Licences that end in advice on how to apply them are also known without it.
    """
    files = sorted((Path(__file__).parent / "license_texts").glob("*.txt"))
    rows = [(f.stem, f.read_text(encoding="utf-8")) for f in files] + [(name, text) for text, name in NOTICES.items()]
    end = "END OF TERMS AND CONDITIONS"
    rows += [(name, terms + more) for name, text in rows for terms, found, _ in [text.partition(end)] if found for more in ("", end)]
    return spark.createDataFrame(rows, "license string, text string")


def scan_licenses(documents: DataFrame, licenses: DataFrame) -> DataFrame:
    """Per document with a known licence: doc_id, license, whole (the entire text is it) and n_lines that are its notice.

    `licenses` has columns license and text. Entire texts are looked up; so are single lines that
    speak of a "licen[cs]e" or "SPDX". Texts that are null or have no letter or digit match nothing.
    A canonical text that stands for several licences gives a row for each. Rows with equal
    doc_id are counted together.
    """
    words = licenses.select("license", canonical(F.col("text")).alias("words")).where("words <> ''")
    known = words.select("license", F.sha2("words", 256).alias("digest")).distinct()
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike("(?i)licen[cs]e|spdx"))
    unit = lambda whole, text: F.struct(F.lit(whole).alias("whole"), text.alias("text"))
    units = F.concat(F.array(unit(True, F.col("text"))), F.transform(lines, lambda line: unit(False, line)))
    looked_up = documents.where("text is not null").select("doc_id", F.explode(units).alias("unit"))
    digests = looked_up.select("doc_id", "unit.whole", F.sha2(canonical(F.col("unit.text")), 256).alias("digest"))
    found = digests.join(known, "digest").groupBy("doc_id", "license")
    return found.agg(F.max("whole").alias("whole"), F.count_if(~F.col("whole")).alias("n_lines"))
