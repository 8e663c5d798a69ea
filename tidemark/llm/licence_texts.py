"""Recognise licence texts and notices by the digest of their canonical form.

Case, punctuation, copyright lines, titles and equivalent spellings don't change what a licence says, so
they are removed or unified before hashing; after that, equal digests mean the same licence. A
whole document and each of its lines are looked up. Everything is built-in Spark functions.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import written

# One-line notices by which texts say how they are licensed.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "Released under the Apache License 2.0."],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.", "SPDX-License-Identifier: MIT"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.", "SPDX-License-Identifier: GPL-3.0-only"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "all-rights-reserved": ["All rights reserved."],
}
# Spellings that count as the same word in licence texts.
EQUIVALENT = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "acknowledgement": "acknowledgment", "analogue": "analog",
    "authorisation": "authorization", "authorised": "authorized", "calibre": "caliber", "cancelled": "canceled", "favour": "favor",
    "fulfil": "fulfill", "honour": "honor", "initialise": "initialize", "judgement": "judgment", "labour": "labor",
    "modelling": "modeling", "noncommercial": "non commercial", "organisation": "organization",
    "owner": "holder", "percent": "per cent", "programme": "program", "recognise": "recognize", "sublicence": "sublicense",
    "utilisation": "utilization", "whilst": "while", "wilful": "willful", "https": "http",
}
# Words after "copyright" or "(c)" in running text, whose lines may begin with them wherever the text is wrapped.
RUNNING = (r"copyright[\"”]|copyright(-like|[.,;]|[ \t]*$|[ \t]+(holders?|owners?|ownership|notices?|and|law|line|disclaimer|the|interest|resulting|license|on|"
           r"permission|doctrines|statement|treaty|are|if|or|of)\b)|\(c\)[ \t]*($|(you|under|representations|the)\b)")
# A line that only names the copyright holder, or only titles the licence.
LEFT_OUT = rf"(?m)^[ \t]*(?!{RUNNING})(copyright\b|\(c\)|©).*$|^[ \t]*(the )?[a-z0-9 -]{{2,20}} licen[sc]e[ \t]*$"


def canonical_lines(texts: DataFrame) -> DataFrame:
    """``texts`` with ``lines`` in place of ``text``: its lines in lower case, without
    copyright lines and punctuation, blank ones left out; none for a null text."""
    rest = [c for c in texts.columns if c != "text"]
    plain = F.regexp_replace(F.regexp_replace(F.lower(F.coalesce("text", F.lit(""))), LEFT_OUT, ""), r"[^\p{L}\p{N}\n]+", " ")
    texts = texts.select(*rest, plain.alias("plain"))
    unified = F.col("plain")
    for word, same in EQUIVALENT.items():
        unified = F.regexp_replace(unified, rf"\b{word}\b", same)
    # One search tells whether a text needs the replacements at all.
    plain = F.when(F.col("plain").rlike(rf"\b({'|'.join(EQUIVALENT)})\b"), unified).otherwise(F.col("plain"))
    lines = F.filter(F.transform(F.split(plain, "\n"), lambda line: F.trim(line)), lambda line: line != "")
    return texts.select(*rest, lines.alias("lines"))


def known_licences(spark: SparkSession) -> DataFrame:
    """``(licence, text)`` of the licence texts and notices that come with the library."""
    texts = [(path.stem, path.read_text("utf-8")) for path in sorted((Path(__file__).parent / "licences").glob("*.txt"))]
    return spark.createDataFrame(texts + [(name, notice) for name, notices in NOTICES.items() for notice in notices],
                                 "licence string, text string")


def find_licences(docs: DataFrame, licences: DataFrame) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``: ``text_digest``, ``licence`` and ``notices``.

    ``licence`` names the entry of ``licences(licence, text)`` that the whole document equals in
    canonical form, else null; ``notices`` lists, sorted, those that single lines equal. Of
    several names with one text the first in order counts. Documents without words have a null digest and no
    licence. Other columns are ignored.
    """
    digest = lambda lines: F.when(F.size(lines) > 0, F.sha2(F.array_join(lines, " "), 256))
    known = (canonical_lines(licences.select("licence", "text")).select("licence", digest(F.col("lines")).alias("digest"))
             .where("digest IS NOT NULL").groupBy("digest").agg(F.min("licence").alias("licence")))
    df = canonical_lines(docs.select("doc_id", F.xxhash64("text").alias("mark"), "text"))
    # Written once: both look-ups below read the digests, not the texts.
    df = written(df.select("doc_id", "mark", digest(F.col("lines")).alias("text_digest"),
                           F.array_distinct(F.transform("lines", lambda line: F.unhex(F.sha2(line, 256)))).alias("lines")), "digests")
    whole = df.select("doc_id", "mark", "text_digest").join(known.toDF("text_digest", "licence"), "text_digest", "left")
    # Hits are few next to lines; per document there are at most as many as known licences.
    notices = (df.select("doc_id", "mark", F.explode("lines").alias("line_digest"))
               .join(known.select(F.unhex("digest").alias("line_digest"), "licence"), "line_digest").groupBy("doc_id", "mark").agg(F.array_sort(F.collect_set("licence")).alias("notices"))
               .toDF("notice_id", "notice_mark", "notices"))
    same = whole["doc_id"].eqNullSafe(notices["notice_id"]) & (whole["mark"] == notices["notice_mark"])
    return whole.join(notices, same, "left").select("doc_id", "text_digest", "licence", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))
