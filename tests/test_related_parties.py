"""Connected clients and the time their money stays, on small made-up ledgers."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from fundflow.plans.related_parties import client_groups, deposit_retention, related_party_position

LEDGER = "business_date string, direction string, party string, amount int"


def registries(spark, accounts=(), debit=(), voucher=(), gift=()):
    cards = "CARDNO string, ACNO string, CUSTNO string"
    return {"accounts": spark.createDataFrame(list(accounts), "ACNO string, CUSTNO string"), "debit_cards": spark.createDataFrame(list(debit), cards),
            "voucher_cards": spark.createDataFrame(list(voucher), cards), "gift_cards": spark.createDataFrame(list(gift), cards)}


def test_identifiers_are_tied_through_others(spark):
    tables = registries(spark, [("a1 ", "c9"), ("a2", " c9"), ("a3", None), (" ", "c8")], [("k1", "a2", "c7"), ("k2", None, "c7")],
                        [("k3", "", "c6")], [("k4", "a3", "junk"), ("k5", "a4", "junk")])
    groups = {r.party: r.group_id for r in client_groups(tables).collect()}
    assert groups == {**dict.fromkeys(["a1", "a2", "c9", "k1", "c7", "k2"], "a1"), "k3": "c6", "c6": "c6", "a3": "a3", "k4": "a3", "k5": "a4", "a4": "a4"}
    rows = [("260301", "I", "a1", 5), ("260301", "O", "k1 ", 3), ("260302", "I", "c9", None), ("260302", "I", "new", 4), ("260302", "I", None, 9)]
    got = related_party_position(spark.createDataFrame(rows, LEDGER), client_groups(tables))
    assert sorted(map(tuple, got.collect())) == [("a1", 3, 5, 3, 2), ("new", 1, 4, 0, 4)]


def plain_retention(rows):
    """Pay out the oldest money first, one holder and one day after another."""
    sums = defaultdict(lambda: [0, 0])
    for day, direction, party, amount in rows:
        sums[party, day][direction == "O"] += amount
    held, amounts, holders = defaultdict(list), Counter(), Counter()
    for (party, day), (came, left) in sorted(sums.items()):
        queue, left = held[party], max(left, 0)
        queue.append([day, max(came, 0)])
        while left and queue:
            taken = min(left, queue[0][1])
            left -= taken
            queue[0][1] -= taken
            if taken:
                amounts[queue[0][0], day] += taken
                holders[queue[0][0], day] += 1
            if not queue[0][1]:
                queue.pop(0)
    for queue in held.values():
        for day, rest in queue:
            if rest:
                amounts[day, None] += rest
                holders[day, None] += 1
    return {key: (amounts[key], holders[key]) for key in amounts}


def test_oldest_money_leaves_first(spark):
    rng = random.Random(8)
    rows = [(f"2603{rng.randrange(1, 13):02}", rng.choice("IO"), f"p{rng.randrange(25)}", rng.randrange(-3, 12)) for _ in range(600)]
    nobody = client_groups(registries(spark))
    got = deposit_retention(spark.createDataFrame(rows, LEDGER), nobody)
    assert {(r.in_day, r.out_day): (r.amount, r.holders) for r in got.collect()} == plain_retention(rows)
