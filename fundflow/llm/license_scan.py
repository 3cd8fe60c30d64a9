"""Licence scans: canonical digests of whole texts and of single lines, looked up among known licences."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundflow.llm.tables import read

# Spellings that mean the same in a licence, each with the form that the digest uses.
SPELLINGS = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "sub license": "sublicense",
    "copyright owner": "copyright holder", "non commercial": "noncommercial", "per cent": "percent",
    "organisation": "organization", "acknowledgement": "acknowledgment", "favour": "favor",
    "v2": "version 2", "v3": "version 3", "https": "http",
}
LAST_LINE = "END OF TERMS AND CONDITIONS"
# Words that follow "copyright" in running text, where a line may begin with it.
RUNNING = ("notices?|holders?|owners?|laws?|licen[sc]es?|statements?|interests?|treaty|treaties|act|rights?|status|protection|disclaimer|"
           "permission|ownership|doctrines|and|or|on|in|is|are|to|the|by|of|for|as|that|this|resulting|does|can|material|if|you|under|with|it|may|infringement")
COPYRIGHT_LINE = (r"(?m)^[^\p{L}\p{N}\n]*(?:(?:copyright|\(c\)|©)[^\n]*(?:\d{4}|all rights reserved)[^\n]*"
                  r"|(?:copyright[ \t]*(?:\(c\)|©)|©)[^\n]*"
                  rf"|copyright[ \t]+(?!(?:{RUNNING})\b)[^\n]*\p{{L}}[^\n]*"
                  r"|all rights reserved[^\p{L}\p{N}\n]*)$")
# Leading lines such as "The MIT License (MIT)" or "Version 2.0, January 2004", once normalised.
TITLE = (r"^(?:(?:(?!licensed|released|this|permission|under)(?:[^ \n]+ ){0,6}license(?: [^ \n]+){0,3}"
         r"|version \d[^\n]*|http [^\n]*)\n)+")


def known_licenses(spark: SparkSession, folder: str | None = None) -> DataFrame:
    """(license, text) of the licence texts and notices that come with the library.

    ``folder`` names another set: a folder, readable by Spark, of files named ``<license>.txt`` or
    ``<license>.<anything>.txt``.
    """
    if folder:
        files = spark.read.text(folder, wholetext=True).select(F.input_file_name().alias("path"), F.col("value").alias("text"))
        return files.select(F.regexp_extract("path", r"([^/]+?)(?:\.[a-z_]+)?\.txt$", 1).alias("license"), "text")
    files = sorted((Path(__file__).parent / "licenses").glob("*.txt"))
    texts = [(f.name.removesuffix(".txt").split("+")[0], f.read_text("utf-8")) for f in files]
    # Many copies leave out what follows the terms: advice on how to apply them.
    rows = texts + [(name, text[: text.index(LAST_LINE) + len(LAST_LINE)]) for name, text in texts if LAST_LINE in text]
    return spark.createDataFrame(rows, "license string, text string")


def canonical_lines(text: Column) -> Column:
    """The text's lines in lower case, with words alone; copyright and blank lines are left out."""
    plain = F.regexp_replace(F.lower(text), COPYRIGHT_LINE, "")
    plain = F.regexp_replace(plain, r"[^\p{L}\p{N}\n]+", " ")
    spelled = plain
    for spelling, form in SPELLINGS.items():
        spelled = F.regexp_replace(spelled, rf"\b{spelling}\b", form)
    plain = F.when(F.rlike(plain, F.lit(rf"\b(?:{'|'.join(SPELLINGS)})\b")), spelled).otherwise(plain)
    return F.filter(F.transform(F.split(plain, "\n"), lambda line: F.trim(line)), lambda line: line != "")


def _whole(lines: Column) -> Column:
    """The words of a whole text without its title."""
    return F.translate(F.regexp_replace(F.array_join(lines, "\n"), TITLE, ""), "\n", " ")


def _digest(words: Column) -> Column:
    return F.sha2(words, 256)


def scan_licenses(documents: DataFrame, known: DataFrame) -> DataFrame:
    """(doc_id, license, whole_text, times): the known licences that a document is or holds.

    A licence matches as the document's whole text, or as one of its lines; both count once
    normalised, and a whole text with or without its title.  Null and empty texts match nothing.  ``known`` has columns license and text; texts
    that normalise alike are all reported.
    """
    known = known.select("license", _digest(_whole(canonical_lines(F.col("text")))).alias("digest")).distinct()
    lines = documents.select("doc_id", canonical_lines(F.col("text")).alias("lines")).where(F.size("lines") > 0)
    whole = F.struct(_whole(F.col("lines")).alias("words"), F.lit(True).alias("whole_text"))
    single = F.transform("lines", lambda line: F.struct(line.alias("words"), F.lit(False).alias("whole_text")))
    units = lines.select("doc_id", F.explode(F.when(F.size("lines") > 1, F.concat(F.array(whole), single))
                                             .otherwise(F.array(whole))).alias("unit"))
    found = units.select("doc_id", "unit.whole_text", _digest(F.col("unit.words")).alias("digest")).join(known, "digest")
    return found.groupBy("doc_id", "license", "whole_text").agg(F.count(F.lit(1)).alias("times"))


def license_scan_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document that is or quotes a known licence text or notice."""
    return scan_licenses(read(spark, root, "documents"), known_licenses(spark))
