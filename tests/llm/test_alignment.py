"""Benchmark items in documents, against a plain alignment of all pairs of made-up texts."""

from __future__ import annotations

import random

from fundflow.llm.decontaminate import leaked_items

from .test_dedup import WORDS, prose

STOCK = "choose the right answer to this question"


def plain_score(text, item):
    """Smith-Waterman over words, as a share of a perfect copy's points."""
    text, item = (t.lower().replace(".", "").split() for t in (text, item))
    row, best = [0] * (len(text) + 1), 0
    for word in item:
        new = [0]
        for k, other in enumerate(text):
            new.append(max(0, row[k] + (2 if word == other else -1), row[k + 1] - 1, new[k] - 1))
        row, best = new, max(best, *new)
    return best / (2 * len(item))


def reworked(text, rng):
    """Some words replaced, left out or added."""
    out = []
    for word in text.split():
        kind = rng.random()
        out += [word] if kind > 0.3 else [] if kind > 0.2 else [rng.choice(WORDS)] if kind > 0.1 else [word, rng.choice(WORDS)]
    return " ".join(out)


def runs(text):
    words = text.lower().replace(".", "").split()
    return {tuple(words[k : k + 4]) for k in range(len(words) - 3)}


def test_equals_plain_alignment_where_all_share_a_phrase(spark, documents):
    rng = random.Random(5)
    items = [f"{STOCK} {prose(100 + k, rng.randrange(6, 50))}" for k in range(30)]
    texts = [f"{prose(200 + k, 30)} {STOCK} {prose(300 + k, 40)}" for k in range(30)]
    texts += [f"{prose(400 + k, 20)} {reworked(items[k % 30], rng)} {prose(500 + k, 20)}" for k in range(60)]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.score for r in leaked_items(documents(*texts), bench).collect()}
    want = {(d, i): plain_score(text, item) for d, text in enumerate(texts) for i, item in enumerate(items) if runs(text) & runs(item)}
    assert got == {pair: score for pair, score in want.items() if score >= 0.5}
    assert len(want) > 1500 and 30 < len(got) < 200
