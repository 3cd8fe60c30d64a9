"""Graph jobs against brute-force versions on the same edges."""

from __future__ import annotations

import random
from collections import defaultdict, deque
from datetime import datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest

from fundflow.plans.graph import (
    card_transfer_rings,
    connected_components,
    money_trail,
    payment_edges_from,
    strongly_connected,
    trace_from,
    weighted_pagerank,
)
from fundflow.sources.schemas import SCHEMAS


@pytest.fixture(scope="module")
def edges(spark, sf001):
    df = payment_edges_from(spark, sf001)
    return df, [(r.src, r.dst, r.amount) for r in df.collect()]


def test_components_match_union_find(edges):
    df, rows = edges
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b, _ in rows:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for v in list(parent):
        members[find(v)].append(v)
    want = {v: min(vs) for vs in members.values() for v in vs}
    got = {r.account: r.component for r in connected_components(df).collect()}
    assert got == want


@pytest.mark.parametrize("part_edges", [100_000, 3])
def test_pagerank_matches_power_iteration(edges, part_edges):
    df, rows = edges
    pos = [(a, b, float(w)) for a, b, w in rows if w is not None and w > 0]
    nodes = sorted({a for a, _, _ in pos} | {b for _, b, _ in pos})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    wmat = defaultdict(float)
    for a, b, w in pos:
        wmat[(idx[a], idx[b])] += w
    out = np.zeros(n)
    for (i, _), w in wmat.items():
        out[i] += w
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        c = np.zeros(n)
        for (i, j), w in wmat.items():
            c[j] += r[i] * w / out[i]
        new = (1 - 0.85) / n + 0.85 * (c + r[out == 0].sum() / n)
        done = np.abs(new - r).sum() < 1e-15
        r = new
        if done:
            break
    got = {row.account: row.rank for row in weighted_pagerank(df, part_edges=part_edges).collect()}
    assert set(got) == set(nodes)
    assert max(abs(got[v] - r[idx[v]]) / r[idx[v]] for v in nodes) < 1e-8
    assert abs(sum(got.values()) - 1) < 1e-9


def test_trace_matches_breadth_first_search(edges):
    df, rows = edges
    nxt = defaultdict(set)
    for a, b, _ in rows:
        nxt[a].add(b)
    start = max(nxt, key=lambda k: len(nxt[k]))
    seen, queue = {start: 0}, deque([start])
    while queue:
        v = queue.popleft()
        if seen[v] == 4:
            continue
        for w in nxt[v]:
            if w not in seen:
                seen[w] = seen[v] + 1
                queue.append(w)
    want = {v: h for v, h in seen.items() if v != start}
    got = {r.account: r.hops for r in trace_from(df, start).collect()}
    assert got == want


def plain_rings(links):
    """Each node on a ring with the least node of its ring, by plain search from every node."""
    after = {}
    for a, b in links:
        after.setdefault(a, set()).add(b)

    def reached(start):
        seen, todo = set(), [start]
        while todo:
            for b in after.get(todo.pop(), set()) - seen:
                seen.add(b)
                todo.append(b)
        return seen

    reach = {n: reached(n) for n in {n for link in links for n in link}}
    rings = {n: min(m for m in reach[n] if n in reach[m]) for n in reach if n in reach[n]}
    return {n: r for n, r in rings.items() if sum(r == q for q in rings.values()) > 1}


def test_rings_equal_plain_search(spark):
    rng = random.Random(5)
    links = {(f"r{rng.randrange(60)}", f"r{rng.randrange(60)}") for _ in range(85)}
    links |= {(f"long{k}", f"long{(k + 1) % 300}") for k in range(300)}  # a ring of 300
    links |= {("hub", f"leaf{k}") for k in range(200)} | {(f"leaf{k}", "hub") for k in range(0, 200, 3)}
    links |= {(f"way{k}", f"way{k + 1}") for k in range(40)} | {("way40", "long7"), ("self", "self")}
    got = {r.node: r.ring for r in strongly_connected(spark.createDataFrame(sorted(links), "src string, dst string")).collect()}
    assert got == plain_rings(links)


def test_card_rings_sum_transfers_within_the_ring(spark):
    def row(seq, card, dest, amount, process="460000", ok="S"):
        values = dict(TxnSeq=seq, business_date="260301", CardNo=card, DestPan=dest, Amount=Decimal(amount), ProcessCode=process, SuccessOrFailure=ok)
        return tuple(values.get(f.name) for f in SCHEMAS["card_txns"].fields)

    rows = [row(1, " a", "b ", 5), row(1, " a", "b ", 5), row(2, "b", "c", 7), row(3, "c", "a", 2), row(4, "c", "d", 100), row(5, "d", "c", 1, ok="F"),
            row(6, "d", "c", 0), row(7, "d", "c", 1, "470000"), row(8, "a", None, 3), row(9, "a", "a", 3), row(10, "e", "", 3), row(11, "b", "a", 4)]
    got = card_transfer_rings(spark.createDataFrame(rows, SCHEMAS["card_txns"])).collect()
    assert sorted(map(tuple, got)) == [("a", "a", 3, 5, 6), ("b", "a", 3, 11, 5), ("c", "a", 3, 2, 7)]
    assert card_transfer_rings(spark.createDataFrame(rows[:1], SCHEMAS["card_txns"])).isEmpty()


def test_money_trail_equals_search_in_time_order(spark):
    """Made-up transfers with equal times, detours that arrive earlier, and a long chain."""
    rng = random.Random(11)
    moves = [(k, rng.randrange(60), f"c{rng.randrange(40)}", f"c{rng.randrange(40)}") for k in range(160)]
    moves += [(1000 + k, 100 + k, f"way{k}", f"way{k + 1}") for k in range(25)] + [(2000, 70, "c0", "way0"), (2001, 100, "way9", "way2")]
    moves = [m for m in moves if m[2] != m[3]]
    begin, reached = datetime(2026, 3, 1), {}
    # by time, and all transfers of one moment before any of their arrivals count
    for time in sorted({m[1] for m in moves}):
        for seq, _, src, dst in sorted(m for m in moves if m[1] == time):
            if dst != "c0" and dst not in reached and (src == "c0" or reached.get(src, (time,))[0] < time):
                reached[dst] = (time, seq, src)
    rows = [(seq, begin + timedelta(seconds=time), src, dst) for seq, time, src, dst in moves]
    df = spark.createDataFrame(rows, "TxnSeq long, TxnTime timestamp, src string, dst string")
    got = {r.card: ((r.arrived - begin).seconds, r.txn_seq, r.from_card) for r in money_trail(df, "c0").collect()}
    assert got == reached and "way25" in got
    assert money_trail(df, "nobody").isEmpty()
