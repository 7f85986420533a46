"""Recognise licence texts and licence notices by canonical digests.

A text is brought to a canonical form (lower case, one spelling for equal
words, no punctuation, no copyright lines) and digested.  Texts whose digest is
known are that licence, whatever their layout.  Whole documents and each of
their lines are looked up in the same pass, so a notice at the end of an
article is found as well as a document that is a licence.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spellings that count as equal in licence texts.
SAME_WORDS = {
    "acknowledgement": "acknowledgment", "analogue": "analog", "analyse": "analyze", "artefact": "artifact",
    "authorisation": "authorization", "authorised": "authorized", "behaviour": "behavior", "calibre": "caliber",
    "cancelled": "canceled", "catalogue": "catalog", "centre": "center", "colour": "color", "cheque": "check",
    "favour": "favor", "fulfil ": "fulfill ", "initialise": "initialize", "judgement": "judgment",
    "labelling": "labeling", "labour": "labor", "licence": "license", "maximise": "maximize",
    "modelled": "modeled", "modelling": "modeling", "offence": "offense", "optimise": "optimize",
    "organisation": "organization", "organise": "organize", "practise": "practice", "programme": "program",
    "realise": "realize", "recognise": "recognize", "signalling": "signaling", "utilisation": "utilization",
    "whilst": "while", "wilful": "willful", "non commercial": "noncommercial", "sub license": "sublicense",
    "http ": "https ",
}

#: One-line notices by licence.
NOTICES = {
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.",),
    "BSD-3-Clause": ("Released under the BSD License.", "Licensed under the 3-Clause BSD License."),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.",
                  "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.",),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0.",),
    "CC0-1.0": ("Licensed under CC0 1.0.",),
    "GPL-2.0": ("This work is licensed under the GNU General Public License, version 2.",),
    "GPL-3.0": ("This work is licensed under the GNU General Public License, version 3.",),
    "LGPL-3.0": ("This work is licensed under the GNU Lesser General Public License, version 3.",),
    "MIT": ("Released under the MIT License.", "Licensed under the MIT License."),
    "MPL-2.0": ("Licensed under the Mozilla Public License, Version 2.0.",),
    "proprietary": ("All rights reserved.",),
}


def canonical_line(line: Column) -> Column:
    """A line in canonical form; empty for blank lines and copyright lines."""
    words = F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}©]+", " ")), F.lit(" "))
    for spelling, word in SAME_WORDS.items():
        words = F.replace(words, F.lit(spelling), F.lit(word))
    words = F.trim(words)
    notice = words.rlike(r"^(©|copyright( c| ©)?( (\d{4}|year)\b|$))")
    return F.when(notice, "").otherwise(F.replace(words, F.lit("©"), F.lit("")))


def canonical_lines(text: Column) -> Column:
    """The lines of a text in canonical form, without those that are empty."""
    lines = F.transform(F.split(F.coalesce(text, F.lit("")), r"\r?\n|\r"), canonical_line)
    return F.filter(lines, lambda line: line != "")


def digest(lines: Column) -> Column:
    """The digest of canonical lines; how the text was broken into lines doesn't count."""
    return F.sha2(F.array_join(lines, " "), 256)


def known_licenses(spark: SparkSession) -> DataFrame:
    """``license_id`` and ``text`` of the licence texts and notices that come with the library."""
    folder = resources.files("payrisk.llm") / "license_texts"
    texts = [(file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")) for file in folder.iterdir()
             if file.name.endswith(".txt")]
    notices = [(name, text) for name, lines in NOTICES.items() for text in lines]
    return spark.createDataFrame(sorted(texts) + notices, "license_id string, text string")


def license_digests(known: DataFrame) -> DataFrame:
    """``digest`` and ``license_id``, one row per digest (of licences with equal texts, the first by name)."""
    lines = known.select("license_id", canonical_lines(F.col("text")).alias("lines")).where(F.size("lines") > 0)
    return lines.groupBy(digest(F.col("lines")).alias("digest")).agg(F.min("license_id").alias("license_id"))


def scan_licenses(docs: DataFrame, known: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, ``license_id`` (the whole text's, or null) and ``notices``.

    ``notices`` has the licences that single lines name, sorted, each once.
    Null and empty texts, and texts of copyright lines only, match nothing.
    Rows that repeat an id are taken as one document whose findings are
    united.  The table of known digests is small beside the documents; Spark
    broadcasts it while it is under its own size limit.
    """
    lines = docs.select(F.col(doc_id).alias("_id"), canonical_lines(F.col(text)).alias("lines"))
    # Position 0 is the whole text; it keeps its row with or without a match.
    units = lines.select("_id", F.posexplode(F.concat(
        F.array(digest(F.col("lines"))),
        F.transform("lines", lambda line: F.sha2(line, 256)))).alias("at", "digest"))
    found = units.join(license_digests(known), "digest", "left").where(
        (F.col("at") == 0) | F.col("license_id").isNotNull())
    return found.groupBy("_id").agg(
        F.min(F.when(F.col("at") == 0, F.col("license_id"))).alias("license_id"),
        F.array_sort(F.collect_set(F.when(F.col("at") > 0, F.col("license_id")))).alias("notices"),
    ).withColumnRenamed("_id", doc_id)
