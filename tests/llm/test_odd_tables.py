"""Every document operator on nulls in any column, repeated rows, clashing column names and no rows at all."""

from __future__ import annotations

import pytest

from fundflow.llm.decontaminate import drop_contaminated
from fundflow.llm.license_scan import known_licenses, scan_licenses
from fundflow.llm.mixing import draw_copies, mix_documents
from fundflow.llm.near_dedup import drop_near_duplicates, near_duplicates
from fundflow.llm.passage_dedup import remove_repeated_passages
from fundflow.llm.pii import find_personal_data, fit_field
from fundflow.llm.quality import fit_quality, keep_good, score_quality
from fundflow.llm.sharding import shard_documents, shard_manifest

CLASHING = ["doc", "id", "_id", "a", "b", "band", "label", "component_id", "kept", "score", "words", "copies", "_copies", "_copy",
            "size", "shard", "slot", "item_id", "license", "spans", "dotted.name"]
LONG = "many words of one very long text " * 20_000


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(1, "some words", "web"), (1, "some words", "web"), (1, "other words", None), (None, "some words", "web"),
            (None, None, None), (2, None, "web"), (3, "", ""), (4, LONG, "books"), (5, LONG, "books")]
    schema = "doc_id long, text string, source string, " + ", ".join(f"`{c}` string" for c in CLASHING)
    return spark.createDataFrame([(*r, *["x"] * len(CLASHING)) for r in rows], schema)


def bench(spark):
    return spark.createDataFrame([(1, "an item of seven words or so"), (1, None), (None, "a b c d e")], "item_id long, text string")


def quality(spark, docs):
    return fit_quality(docs, spark.createDataFrame([(1, 1), (4, 0), (None, None)], "doc_id long, quality int"))


SAME_ROWS = {  # operators that give one row for each row of the table
    "groups": lambda spark, docs: near_duplicates(docs),
    "scores": lambda spark, docs: score_quality(docs, quality(spark, docs)),
    "personal data": lambda spark, docs: find_personal_data(docs, fit_field(docs)),
    "manifest": lambda spark, docs: shard_manifest(docs),
    "shards": lambda spark, docs: shard_documents(docs, [1.0, 2.0]),
    "copies": lambda spark, docs: draw_copies(docs),
    "clean of items": lambda spark, docs: drop_contaminated(docs, bench(spark)),
}
FEWER_ROWS = {
    "one of each group": lambda spark, docs: drop_near_duplicates(docs),
    "good ones": lambda spark, docs: keep_good(docs, quality(spark, docs)),
    "mix": lambda spark, docs: mix_documents(docs),
    "licences": lambda spark, docs: scan_licenses(docs, known_licenses(spark)),
    "passages": lambda spark, docs: remove_repeated_passages(docs),
}


@pytest.mark.parametrize("name", [*SAME_ROWS, *FEWER_ROWS])
def test_odd_and_empty_tables(spark, odd, name):
    run = (SAME_ROWS | FEWER_ROWS)[name]
    rows = run(spark, odd).collect()
    assert len(rows) == 9 if name in SAME_ROWS else len(rows) <= 3 * 9
    assert run(spark, odd.where("false")).collect() == []
