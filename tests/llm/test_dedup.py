"""Near duplicates, repeated passages and benchmark items, against plain versions on made-up texts."""

from __future__ import annotations

import random
import re

from fundflow.operators.components import connected_components
from fundflow.llm.decontaminate import drop_contaminated, leaked_items
from fundflow.llm.near_dedup import drop_near_duplicates, near_duplicates
from fundflow.llm.passage_dedup import remove_repeated_passages

WORDS = [a + b + c for a in "bdfgklm" for b in "aeiou" for c in "nrst"]


def prose(seed, n, stop=12):
    rng = random.Random(seed)
    words = [rng.choice(WORDS) for _ in range(n)]
    return " ".join(w + "." * (k % stop == stop - 1) for k, w in enumerate(words))


def edited(text, seed, changes):
    rng, words = random.Random(seed), text.split()
    for k in rng.sample(range(len(words)), changes):
        words[k] = "changed"
    return " ".join(words)


def plain_components(texts):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets[:a]):
                if x and 100 * len(x & y) >= 75 * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    return [(k, len(s), root[k], root[k] == k) for k, s in enumerate(sets)]


def test_near_duplicates_equal_brute_force(documents):
    base, other = prose(1, 120), prose(2, 90)
    chain = [base]
    for k in range(6):  # each link is close to the one before it, not to the first
        chain.append(edited(chain[-1], k, 3))
    texts = [None, "", " \n", "one two", "One  two", other, other.upper(), *chain, *(edited(base, 50 + k, 4) for k in range(25)),
             prose(3, 4000), edited(prose(3, 4000), 9, 30), prose(4, 60)]
    got = near_duplicates(documents(*texts)).collect()
    assert sorted(map(tuple, got)) == plain_components(texts)
    assert drop_near_duplicates(documents(*texts)).count() == sum(r[3] for r in plain_components(texts))


def test_near_duplicates_of_odd_rows(spark, documents):
    assert near_duplicates(documents("a").where("false")).isEmpty()
    rows = spark.createDataFrame([(None, "a b"), (3, "a b"), (3, "a b"), (1, "a b")], "doc_id long, text string")
    assert sorted(map(tuple, near_duplicates(rows).collect()), key=str) == [
        (1, 1, 1, True), (3, 1, 1, False), (3, 1, 1, False), (None, 1, None, True)]


def test_components_of_a_chain_and_a_hub(spark):
    links = [(k, k + 1) for k in range(100, 160)] + [(7, k) for k in range(1000, 1200)] + [(5, 5), (None, 3)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {k: 100 for k in range(100, 161)} | {k: 7 for k in (7, *range(1000, 1200))}


def test_repeated_passages_go_and_short_phrases_stay(documents):
    passage = prose(5, 60)
    texts = [prose(6, 30) + " " + passage, prose(7, 40) + ". " + passage + " " + prose(8, 20), "Good day to you. " + prose(9, 30),
             "Good day to you. " + prose(10, 30), None, ""]
    got = remove_repeated_passages(documents(*texts)).collect()
    assert [r.doc_id for r in got] == [1]
    removed = got[0].removed[0]
    assert removed.first_doc_id == 0 and texts[1][removed.start:removed.end].strip() in passage
    assert got[0].text == texts[1][:removed.start] + texts[1][removed.end:]
    assert removed.words >= 48
    assert remove_repeated_passages(documents("a").where("false")).isEmpty()


def test_text_between_repeated_lines_stays(documents):
    questions = [prose(70 + k, 11) for k in range(4)]
    cells = ["4", "7", "1", "9"] * 6
    form = lambda *answers: "\n".join(f"{q}\n{a}" for q, a in zip(questions, answers, strict=True))
    other = "\n".join(sorted(cells))
    texts = [form("Yes", "No", "12", "***"), "\n".join(cells), form("No", "Yes", other, "+++"), form("Yes", "No", "13", "***")]
    got = remove_repeated_passages(documents(*texts)).collect()
    assert {r.doc_id: r.text for r in got} == {2: f"\nNo\n\nYes\n\n{other}\n\n+++", 3: "\n13\n"}


def test_short_lines_stay_once(documents):
    line, note = "Read more on our pages", "Note. All of it is free."
    texts = [f"{prose(80 + k, 30)}\n{line}\n{prose(90 + k, 30)} {line}.\n{note}" for k in range(3)]
    got = {r.doc_id: r for r in remove_repeated_passages(documents(*texts)).collect()}
    assert set(got) == {1, 2}
    for k, row in got.items():
        assert row.text == f"{prose(80 + k, 30)}\n\n{prose(90 + k, 30)} {line}.\n"
        assert [r.words for r in row.removed] == [5, 6]


def test_benchmark_items_are_found_copied_and_edited(spark, documents):
    items = [prose(20 + k, 40) for k in range(5)]
    bench = spark.createDataFrame([*enumerate(items), (9, None), (10, "two words")], "item_id long, text string")
    texts = [prose(30, 200) + " " + items[0].upper() + " " + prose(31, 10), prose(32, 50) + " " + edited(items[1], 1, 6), prose(33, 300), None, "",
             " ".join(items[2].split()[:8]) + prose(34, 100)]
    got = {(r.doc_id, r.item_id): r for r in leaked_items(documents(*texts), bench).collect()}
    assert set(got) == {(0, 0), (1, 1)}
    assert got[0, 0].score == 1.0 and (got[0, 0].first_word, got[0, 0].last_word) == (200, 239)
    assert [r.doc_id for r in drop_contaminated(documents(*texts), bench).orderBy("doc_id").collect()] == [2, 3, 4, 5]
    assert leaked_items(documents(*texts), bench.where("false")).isEmpty()


def test_edited_copy_is_found_beside_many_exact_ones(spark, documents):
    item = prose(40, 40)
    words = item.split()
    for k in range(5, 40, 7):
        words[k] = "changed"
    bench = spark.createDataFrame([(0, item)], "item_id long, text string")
    texts = [prose(50 + k, 60) + " " + item for k in range(8)] + [prose(60, 60) + " " + " ".join(words), prose(61, 60)]
    got = {r.doc_id: r.score for r in leaked_items(documents(*texts), bench).collect()}
    assert got == {k: 1.0 for k in range(8)} | {8: (2 * 35 - 5) / 80}
