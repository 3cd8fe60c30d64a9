"""Rows that repeat an id or have none: what the operators return for them, not only how much."""

from __future__ import annotations

import random

from fundflow.llm.mixing import draw_copies, mix_documents
from fundflow.llm.near_dedup import near_duplicates
from fundflow.llm.passage_dedup import remove_repeated_passages
from fundflow.llm.pii import find_personal_data, fit_field

WORDS = [a + b + c for a in "bdfgklm" for b in "aeiou" for c in "nrst"]


def prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def test_passages_are_cut_from_the_text_that_repeats_them(spark):
    shared, own = prose(1, 40), prose(2, 40)
    rows = [(1, shared), (2, own), (2, f"{prose(3, 10)}.\n{shared}"), (None, shared)]
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.text) for r in got] == [(2, f"{prose(3, 10)}.\n")]


def test_other_texts_of_a_copied_id_keep_their_links(spark):
    copied, other = prose(4, 60), prose(5, 60)
    near = " ".join([*other.split()[:-1], "changed"])
    rows = [(1, copied), (5, copied), (5, other), (9, near), (7, prose(6, 60))]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.component_id) for r in got} == {(1, 1), (5, 1), (9, 1), (7, 7)}


def test_mix_takes_what_it_drew_without_ids(spark):
    rows = [(None if k % 2 else k // 4, prose(k, 3 + k % 9), "ab"[k % 3 == 0]) for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    drawn = {}
    for r in draw_copies(docs).collect():
        drawn.setdefault((r.id, r.words), []).append(r.copies)
    got = {}
    for r in mix_documents(docs).collect():
        key = (r.doc_id, len(r.text.split()))
        got[key] = got.get(key, 0) + 1
    assert got == {key: sum(copies) for key, copies in drawn.items() if sum(copies)}


def test_numbers_of_any_length_are_read(spark):
    # made up for the test: an address whose last part has thousands of leading zeros
    text = "at 10.0.0." + "0" * 5000 + "7 and 1.2.3." + "9" * 5000
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert find_personal_data(docs, fit_field(docs)).first().n_ip == 1
