"""The shingle join against brute force on made-up texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from fundflow.llm import ngram_join
from fundflow.llm.ngram_join import COUNTERS, index_entries, similar_documents

WORDS = [a + b + c for a in "bdfgklm" for b in "aeiou" for c in "nrst"]


def prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def edited(text, seed, changes):
    rng, words = random.Random(seed), text.split()
    for k in rng.sample(range(len(words)), changes):
        words[k] = f"changed{seed}"
    return " ".join(words)


def plain_components(texts):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    root = list(range(len(texts)))

    def find(k):
        return k if root[k] == k else find(root[k])

    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if x and 100 * len(x & y) >= 90 * len(x | y):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return [(k, len(s), find(k)) for k, s in enumerate(sets)]


def made_up_texts():
    chain, stock = [prose(1, 150)], prose(2, 60)
    for k in range(8):  # each is close to the one before it, not to the first
        chain.append(edited(chain[-1], k, 2))
    return [None, "", " \n", "one two", "One  two", "one two three", prose(3, 12), prose(3, 11), prose(3, 10), *chain,
            *(edited(chain[0], 50 + k, k % 5) for k in range(40)), *(stock + " " + prose(100 + k, k) for k in range(30)),
            prose(5, 5000), edited(prose(5, 5000), 9, 60), edited(prose(5, 5000), 10, 300), chain[0].upper()]


@pytest.mark.parametrize("rounds", [0, 1])
def test_components_equal_brute_force(documents, monkeypatch, rounds):
    monkeypatch.setattr(ngram_join, "STAR_ROUNDS", rounds)
    monkeypatch.setattr(ngram_join, "PARTNER_ROUNDS", rounds)
    monkeypatch.setattr(ngram_join, "BLOCK_ROWS", 7)
    texts = made_up_texts()
    random.Random(6).shuffle(texts)
    assert sorted(map(tuple, similar_documents(documents(*texts)).collect())) == plain_components(texts)


def test_similar_sets_share_an_index_entry():
    rng = np.random.default_rng(3)
    for turn in range(1500):
        size = int(rng.integers(9, 400))
        shingles = rng.integers(0, 2**64, size + size // 9, dtype=np.uint64)
        a, b = shingles[:size], shingles[rng.integers(0, size // 9 + 1):]
        if 100 * len(np.intersect1d(a, b)) < 90 * len(np.union1d(a, b)):
            continue
        counts = rng.integers(0, 4, COUNTERS).astype(np.int32)
        frequent = rng.integers(-1, 4)  # from all shingles frequent to none
        found = [set(index_entries(np.sort(s), counts, frequent).tolist()) for s in (a, b)]
        assert found[0] & found[1]


def test_odd_tables(spark, documents):
    assert similar_documents(documents("a").where("false")).isEmpty()
    long = prose(8, 30)
    rows = [(None, long), (3, long), (3, long), (3, prose(9, 40)), (1, long), (5, edited(prose(9, 40), 1, 1)), (6, None)]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, size int, component_id string")
    assert sorted(map(tuple, similar_documents(table).collect()), key=str) == [
        (1, 28, 1), (3, 28, 1), (3, 28, 1), (3, 38, 1), (5, 38, 5), (6, 0, 6), (None, 28, None)]


def test_shingle_sets_are_not_stored(documents, monkeypatch):
    stored, saved = [], ngram_join.saved
    monkeypatch.setattr(ngram_join, "saved", lambda df: stored.extend(df.columns) or saved(df))
    found = similar_documents(documents(*(edited(prose(1, 150), k, 1) for k in range(3)))).collect()
    assert {r.component_id for r in found} == {0}
    assert "entries" in stored and "shingles" not in stored


def test_long_documents_are_ruled_out_without_their_sets(documents, monkeypatch):
    compared, confirmed = [], ngram_join._confirmed
    monkeypatch.setattr(ngram_join, "_confirmed", lambda pairs, texts: compared.extend(map(tuple, pairs.collect())) or confirmed(pairs, texts))
    stock, first, second = prose(1, 5000), prose(2, 4000), prose(3, 4000)
    # the other rows make the stock text the rarer part, so that index entries meet there
    texts = [f"{stock} {first}", f"{stock} {second}", f"{stock} {second} end", *[first] * 3, *[second] * 3]
    assert [r.component_id for r in similar_documents(documents(*texts)).orderBy("doc_id").collect()] == [0, 1, 1, 3, 3, 3, 6, 6, 6]
    assert set(compared) == {(1, 2)}
