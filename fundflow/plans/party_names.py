"""Payer and payee names that differ by one letter: likely misspellings of one party.

Two names of equal length that differ in one character become equal when both lose the character at
that place, and a name with one character more becomes the shorter one when it loses that character.
So names meet where the same is left of them, and only similar names meet.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundflow.plans.counterparty import one_spelling
from fundflow.session import checkpoint_root
from fundflow.sources.tables import load_sources

# The tables that hold names of payers and payees, with their columns.
NAMES = {"cheques": "BenefName", "ach_credits": "SenderName", "rtgs_messages": "OrderOfName"}


def clean_name(name: Column | str) -> Column:
    """One spelling for kaf and yeh, and one plain space for white space and zero-width non-joiners."""
    return F.trim(F.regexp_replace(one_spelling(name), r"[\x{200C}\p{IsWhite_Space}]+", " "))


def similar_names(names: DataFrame) -> DataFrame:
    """Pairs of names (name, n) one character apart: (name, similar, name_rows, similar_rows).

    Names have to be distinct.  ``name`` is the lesser of both by code point.  Shortened names travel
    as hashes next to a number for the whole name, so long names cost no more than their length; the
    texts join the pairs at the end, where one edit is confirmed.
    """
    checkpoint_root(names.sparkSession)
    # the checkpoint also fixes the numbers, which another run of the plan could give to other names
    names = names.select(F.monotonically_increasing_id().alias("id"), "name", "n").checkpoint()
    # at place 0 nothing is taken out: the whole name meets names with one character more
    place = F.explode(F.sequence(F.lit(0), F.char_length("name"))).alias("place")
    rest = F.concat(F.left("name", F.col("place") - 1), F.substring("name", F.col("place") + 1, F.char_length("name")))
    # shuffled here, so that the window does not shuffle the structs of its lists as well
    cut = names.select("id", "name", place).select("id", "place", F.xxhash64(rest).alias("rest")).repartition("rest")

    # each name with the names numbered before it that share the rest; most rests belong to one name only
    lower = Window.partitionBy("rest").orderBy("id").rangeBetween(Window.unboundedPreceding, -1)
    met = cut.select("id", "place", F.collect_list(F.struct("id", "place")).over(lower).alias("others"))
    met = met.select("id", "place", F.explode("others").alias("other"))
    alike = (F.col("place") == F.col("other.place")) | (F.col("place") == 0) | (F.col("other.place") == 0)
    pairs = met.where(alike).select(F.col("other.id").alias("a"), F.col("id").alias("b"))

    def side(end: str) -> DataFrame:
        return names.select(F.col("id").alias(end), F.struct("name", "n").alias(f"{end}_name"))

    both = pairs.distinct().join(side("a"), "a").join(side("b"), "b").where(F.levenshtein("a_name.name", "b_name.name", 1) == 1)
    low, high = F.least("a_name", "b_name"), F.greatest("a_name", "b_name")
    return both.select(low["name"].alias("name"), high["name"].alias("similar"), low["n"].alias("name_rows"), high["n"].alias("similar_rows"))


def similar_party_names_report(spark: SparkSession, root: str) -> DataFrame:
    """Names of cheques, transfers and settlements that differ by one letter, with the rows that hold each."""
    tables = load_sources(spark, root, tables=tuple(NAMES))
    names = reduce(DataFrame.union, [tables[t].select(clean_name(c).alias("name")) for t, c in NAMES.items()])
    return similar_names(names.where("name != ''").groupBy("name").agg(F.count(F.lit(1)).alias("n")))
