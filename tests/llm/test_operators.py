"""Scores, search, formatting, personal data, sharding, mixing and licences on made-up rows."""

from __future__ import annotations

import random
import zlib

import numpy as np
from pyspark.sql import functions as F

from fundflow.llm.chat_format import CONTROLS, escape, format_audit, format_conversations, parse, render, unescape
from fundflow.llm.exact_search import nearest
from fundflow.llm.license_scan import known_licenses, scan_licenses
from fundflow.llm.mixing import draw_copies, mix_documents, source_targets
from fundflow.llm.pii import KINDS, Field, find_personal_data, pattern_spans
from fundflow.llm.quality import fit_quality, keep_good, score_quality
from fundflow.llm.sharding import shard_documents, shard_manifest


def test_quality_separates_held_out_junk(spark, documents):
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 8)))
    texts = [" ".join(word() + ("#$%" if k % 2 else "") for _ in range(rng.randint(5, 200))) for k in range(400)]
    labels = spark.createDataFrame([(k, 1 - k % 2) for k in range(400)] + [(None, 1), (5000, None)], "doc_id long, quality int")
    docs = documents(*texts, None, "")
    net = fit_quality(docs, labels)
    scores = {r.doc_id: r.score for r in score_quality(docs, net).collect()}
    held = [k for k in range(400) if zlib.crc32(str(k).encode()) % 5 == 0]
    assert len(scores) == 402 and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[k] >= 0.3) == (k % 2 == 0) for k in held]) > 0.95
    assert keep_good(docs, net).columns == docs.columns
    assert score_quality(docs, fit_quality(docs, labels.where("false"))).count() == 402


def test_search_equals_brute_force_with_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = [list(map(float, v)) for v in rng.normal(size=(300, 6)).round(1)]
    rows = [*enumerate(vectors), (300, None), (400, [None] * 6), (500, [float("nan")] * 6), (600, [float("inf")] * 6), (700, vectors[0])]
    got = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 100 == 0, 10).collect()
    good = {k: np.floor(1024 * np.array(v)).astype(int) for k, v in rows if v and k < 400 or k == 700}
    want = [(q, rank, *x) for q in (0, 100, 200, 700) for rank, x in enumerate(
        sorted(((k, int(good[q] @ v)) for k, v in good.items() if k != q), key=lambda x: (-x[1], x[0]))[:10], 1)]
    assert sorted(map(tuple, got)) == want


def test_control_strings_survive_a_round_trip():
    rng = random.Random(3)  # made-up texts of control strings and their parts
    for _ in range(3000):
        text = "".join(rng.choice([*CONTROLS, "<", "[", "\\", "|", "a", "\n"]) for _ in range(rng.randint(0, 8)))
        assert unescape(escape(text)) == text and not any(c in escape(text) for c in CONTROLS)
        assert parse(render(text, text)[0]) == (text, text)


def test_events_fold_into_final_messages(spark):
    # a made-up log: a streamed answer, started anew, and an edited question
    log = [(1, 0, 0, "message", "user", "Hi"), (1, 0, 5, "edit", "user", "Hello"), (1, 1, 1, "delta", "assistant", "No"),
           (1, 1, 2, "regenerate", "assistant", None), (1, 1, 3, "delta", "assistant", "Good "), (1, 1, 4, "delta", "assistant", "day"),
           (2, None, 0, None, None, None)]
    got = format_conversations(spark.createDataFrame(log, "conv_id long, turn long, seq long, kind string, role string, text string"))
    assert sorted((r.conv_id, r.turn, *parse(r.formatted)) for r in got.where("conv_id = 1").collect()) == [
        (1, 0, "user", "Hello"), (1, 1, "assistant", "Good day")]
    assert [(r.n_turns, r.loss_chars) for r in format_audit(got).orderBy("conv_id").collect()] == [(2, 8), (1, 0)]


def test_personal_data_patterns_and_look_alikes(documents):
    # made-up addresses and numbers
    text = "Write to ann.07@mail.example.com or 10.0.0.1, not 10.0.0.999; card 4111 1111 1111 1111, phone +49 (30) 1234567."
    assert [(KINDS[k], text[s:e]) for k, s, e in pattern_spans(text)] == [
        ("email", "ann.07@mail.example.com"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+49 (30) 1234567")]
    assert pattern_spans("1" * 200_000 + "a" * 200_000 + "@") == []
    known = [f"x.{k:02}@mail.example.com wrote, then x.{k:02}@mail.example.com again and nobody else" for k in range(60)]
    again = "ann.07@mail.example.com wrote. Later ann.07 called, and the others did not."
    rows = find_personal_data(documents(again, None, "the others"), Field(known)).orderBy("doc_id").collect()
    start = again.index("ann.07 called")
    assert rows[0].n_email == 1 and f"email:{start}:{start + 6}" in rows[0].spans
    assert [r.spans for r in rows[1:]] == ["", ""]


def test_shards_move_only_into_a_new_one(documents):
    rows = shard_manifest(documents(*(f"text {k % 7}" for k in range(900)), None), 8).collect()
    assert len(rows) == 901 and all(r.grown_shard in (r.shard, 8) for r in rows)
    for shard in range(8):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    halves = shard_documents(documents(*"a" * 2000), [3.0, 1.0]).groupBy("shard").count().orderBy("shard").collect()
    assert 1400 < halves[0]["count"] < 1600
    assert shard_manifest(documents("a").where("false")).isEmpty()


def test_mix_comes_near_its_targets(spark, documents):
    sizes = spark.createDataFrame([("a", 10), ("b", 400), (None, 590)], "source string, size long")
    assert {r.source: r.target for r in source_targets(sizes).collect()} == {"a": 30.0, "b": 970 * 2 / 3, None: 970 / 3}
    docs = documents(*("w " * (k % 9) for k in range(3000)), None, sources=("x", "y", "z", None))
    first, again = draw_copies(docs).collect(), draw_copies(docs).collect()
    assert sorted(map(str, first)) == sorted(map(str, again)) and len(first) == 3001
    for source in ("x", "y", "z", None):
        own = [r for r in first if r.source == source]
        assert abs(sum(r.copies * r.words for r in own) - own[0].target) <= 9 and max(r.copies for r in own) <= 3
    assert mix_documents(docs).count() == sum(r.copies for r in first)
    assert mix_documents(docs.where("false")).isEmpty()


def test_licenses_match_as_whole_texts_and_lines(spark, documents):
    known = known_licenses(spark)
    mit = known.where("license = 'MIT' and length(text) > 100").first().text
    other_mark = mit.replace("<year> <copyright holders>", "2021 A. Person").replace("sublicense", "Sub-License").upper()
    got = scan_licenses(documents(other_mark, "My text.\nReleased under the MIT licence!\nMore.", "Released under nothing", None, ""), known)
    assert sorted(map(tuple, got.collect())) == [(0, "MIT", True, 1), (1, "MIT", False, 1)]


def test_licenses_match_with_other_titles_and_copyright_lines(spark, documents):
    known = known_licenses(spark)
    text = {r.license: r.text for r in known.where("length(text) > 100").collect()}
    mit = text["MIT"][text["MIT"].index("Permission"):]
    bsd = text["BSD-3-Clause"][text["BSD-3-Clause"].index("Redistribution"):]
    isc = " ".join(text["ISC"].split()).replace("ISC License ", "").replace("above copyright", "above\ncopyright")
    got = scan_licenses(documents(mit, "The MIT License (MIT)\n\nCopyright (c) Some Company\n\n" + mit,
                                  "Copyright Some Company\nAll rights reserved.\n\n" + bsd, isc), known)
    assert sorted(map(tuple, got.collect())) == [(0, "MIT", True, 1), (1, "MIT", True, 1), (2, "BSD-3-Clause", True, 1), (3, "ISC", True, 1)]


def test_long_licenses_and_official_notices_are_known(spark, documents):
    known = known_licenses(spark)
    names = ["Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0", "Artistic-1.0-Perl"]
    longest = {r.license: r.text for r in known.orderBy(F.length("text")).collect()}
    notice = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
              "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.")
    short = longest["GPL-3.0"].split("How to Apply These Terms")[0]
    got = scan_licenses(documents(*(longest[n] for n in names), short, "My program.\n" + notice), known).where("whole_text or doc_id = 9")
    assert all(len(longest[n]) > 5000 for n in names)
    assert sorted(map(tuple, got.collect())) == [*((k, n, True, 1) for k, n in enumerate(names)), (8, "GPL-3.0", True, 1), (9, "GPL-3.0", False, 1)]
