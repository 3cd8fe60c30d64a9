"""The payment graph: who pays whom, across transfers, settlements and cheques.

Edges run payer -> payee between account numbers (the last 13 characters of an
IBAN, spaces stripped).  The graph algorithms are iterative DataFrame joins:
each round is a join of the edge list with the current per-node values and a
grouped aggregate, lineage is cut with reliable checkpoints, and the driver
only receives one number per round (a convergence test).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundflow.functions import account_cut, strip
from fundflow.operators.aggregate import WIDE_AMOUNT
from fundflow.operators.components import connected_components as stars
from fundflow.session import checkpoint_root
from fundflow.sources.tables import load_sources, read_table


def _acct(c: str) -> Column:
    return account_cut(strip(c))


def payment_edges(credits: DataFrame, debits: DataFrame, messages: DataFrame, cheques: DataFrame,
                  postings: DataFrame) -> DataFrame:
    """All payments as (src, dst, amount); edges with a NULL or empty end are dropped."""
    post = postings.select(F.col("business_date").alias("p_day"), strip("OptionInfo1").alias("p_track"),
                           strip("Acc").alias("acc"), "TranAtmX")
    chq = cheques.select("business_date", strip("OrderTrackNo").alias("track"), "BenefSheba")
    cheque_edges = chq.join(post, (chq["business_date"] == post["p_day"]) & (chq["track"] == post["p_track"]))
    parts = [
        credits.select(_acct("SenderIban").alias("src"), _acct("RecAccNo").alias("dst"),
                       F.col("Amount").alias("amount")),
        debits.select(_acct("SenderAccNo").alias("src"), _acct("ReceiverIban").alias("dst"),
                      F.col("Amount").alias("amount")),
        messages.select(strip("OrderOfCommentAcno").alias("src"), _acct("BeneficiaryCommentShaba").alias("dst"),
                        F.col("Amount").alias("amount")),
        cheque_edges.select(F.col("acc").alias("src"), _acct("BenefSheba").alias("dst"),
                            F.col("TranAtmX").alias("amount")),
    ]
    edges = reduce(DataFrame.unionByName, parts)
    return edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != "")
                       & (F.col("dst") != ""))


def payment_edges_from(spark: SparkSession, root: str) -> DataFrame:
    """The payment edges of every day under ``root``."""
    return payment_edges(*load_sources(spark, root, tables=(
        "ach_credits", "ach_debits", "rtgs_messages", "cheques", "cheque_postings")).values())


# ------------------------------------------------------------------ components


def _least_upstream(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(node, label): for each of ``nodes`` the least node from which ``links`` (src, dst) lead to it, itself included.

    Every round a node takes the least label among itself and the sources of its links, then the
    label of its label, which also leads to it.  Labels shrink until nothing changes; taking the
    label's label makes the number of rounds logarithmic in the longest way in practice.
    """
    checkpoint_root(nodes.sparkSession)
    links = links.checkpoint()
    labels = nodes.join(links.groupBy(F.col("dst").alias("node")).agg(F.min("src").alias("m")), "node", "left") \
        .select("node", F.least(F.col("node"), F.coalesce(F.col("m"), F.col("node"))).alias("label")).checkpoint()
    while True:
        msgs = links.join(labels, links["src"] == labels["node"]).select(F.col("dst").alias("node"), "label")
        prop = labels.unionByName(msgs).groupBy("node").agg(F.min("label").alias("label"))
        a, b = prop.alias("a"), prop.alias("b")
        jumped = a.join(b, F.col("a.label") == F.col("b.node"), "left").select(
            F.col("a.node").alias("node"),
            F.least(F.col("a.label"), F.coalesce(F.col("b.label"), F.col("a.label"))).alias("label"))
        jumped = jumped.checkpoint()
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "node").where(
            F.col("label") != F.col("old")).limit(1).count()
        labels = jumped
        if changed == 0:
            return labels


def _both_ends(links: DataFrame) -> DataFrame:
    return links.select(F.col("src").alias("node")).union(links.select("dst")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Each account with the least account (code-point order) of its undirected component."""
    linked = stars(edges.select("src", "dst"))
    return _both_ends(edges).join(linked, "node", "left").select(
        F.col("node").alias("account"), F.coalesce("component", "node").alias("component"))


# ------------------------------------------------------------------ rings


def strongly_connected(links: DataFrame) -> DataFrame:
    """(node, ring) for every node that directed ``links`` (src, dst) lead away from and back to.

    ``ring`` is the least node of those that reach each other.  Each round deals the nodes new random
    ranks, then finds for every node the lowest rank upstream and the lowest downstream.  Where both
    are one node, that node's ring is complete.  Nodes of one ring agree in both, so links between
    nodes that do not are dropped, and the next round works on what is left.  Nodes without a link in
    or without one out are dropped first, as they lie on no ring.  No paths or pairs of nodes are listed.
    """
    spark = links.sparkSession
    checkpoint_root(spark)
    left = links.where("src != dst").select("src", "dst").distinct().checkpoint()
    rings, turn = spark.createDataFrame([], "node string, mark string"), 0
    while True:
        size = left.count()
        while size:
            left = (left.join(left.select(F.col("dst").alias("src")).distinct(), "src", "left_semi")
                    .join(left.select(F.col("src").alias("dst")).distinct(), "dst", "left_semi").select("src", "dst").checkpoint())
            size, before = left.count(), size
            if size > 0.9 * before:
                break
        if not size:
            break
        # a rank is a node's name behind random digits, so that no two are equal
        ranked = left.select(*(F.concat(F.lpad(F.hex(F.xxhash64(c, F.lit(turn))), 16, "0"), c).alias(c) for c in ("src", "dst"))).checkpoint()
        nodes = _both_ends(ranked).checkpoint()
        back = ranked.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
        up, down = _least_upstream(nodes, ranked), _least_upstream(nodes, back)
        ends = up.withColumnRenamed("label", "up").join(down.withColumnRenamed("label", "down"), "node").checkpoint()
        rings = rings.union(ends.where("up = down").select(F.substr("node", F.lit(17)), "up")).checkpoint()
        open_ends = ends.where("up != down")
        a, b = (open_ends.select(F.col("node").alias(c), F.struct("up", "down").alias(f"{c}_ends")) for c in ("src", "dst"))
        left = (ranked.join(a, "src").join(b, "dst").where("src_ends = dst_ends")
                .select(*(F.substr(c, F.lit(17)).alias(c) for c in ("src", "dst"))).checkpoint())
        turn += 1
    names = rings.groupBy("mark").agg(F.min("node").alias("ring"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return rings.join(names, "mark").select("node", "ring")


def card_transfers(txns: DataFrame) -> DataFrame:
    """(TxnSeq, TxnTime, src, dst, amount): successful card-to-card transfers, each once.

    Copies of a row count once.  Transfers without one of the cards, or from a card to itself, are left out.
    """
    rows = txns.where((strip("SuccessOrFailure") == "S") & strip("ProcessCode").startswith("46") & (F.col("Amount") > 0))
    rows = rows.select("TxnSeq", "TxnTime", strip("CardNo").alias("src"), strip("DestPan").alias("dst"), F.col("Amount").alias("amount"))
    return rows.where("src != '' and dst != '' and src != dst").dropDuplicates(["TxnSeq"])


def card_transfer_rings(txns: DataFrame) -> DataFrame:
    """Cards that pass money round in circles: (card, ring, cards, sent, received).

    ``ring`` is the least card of the ring and ``cards`` their number; ``sent`` and ``received`` sum
    the card's transfers to and from cards of its ring.
    """
    checkpoint_root(txns.sparkSession)
    moved = card_transfers(txns).groupBy("src", "dst").agg(F.sum("amount").alias("amount")).checkpoint()
    rings = strongly_connected(moved).checkpoint()
    a, b = (rings.select(F.col("node").alias(c), F.col("ring").alias(f"{c}_ring")) for c in ("src", "dst"))
    inside = moved.join(a, "src").join(b, "dst").where("src_ring = dst_ring")
    sums = inside.select(F.col("src").alias("node"), F.col("amount").alias("sent"), F.lit(None).alias("received")).union(
        inside.select("dst", F.lit(None), "amount")).groupBy("node").agg(
        *(F.sum(c).cast(WIDE_AMOUNT).alias(c) for c in ("sent", "received")))
    sizes = rings.groupBy("ring").agg(F.count(F.lit(1)).alias("cards"))
    return rings.join(sizes, "ring").join(sums, "node").select(F.col("node").alias("card"), "ring", "cards", "sent", "received")


# ------------------------------------------------------------------ PageRank


def weighted_pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-11,
                      rounds_per_check: int = 10, part_edges: int = 100_000) -> DataFrame:
    """PageRank over positive-weight edges, out-weights normalised per node, dangling nodes spreading
    their rank uniformly; ranks sum to 1.

    When dangling nodes jump with the teleport distribution (here uniform), the
    PageRank vector is the normalised solution of the "leaky" iteration
    ``x = (1 - d) / N + d * P^T x``, in which dangling mass is simply dropped.
    Each round is therefore one join of the transition list with the current
    values and one grouped sum, with no global scalar inside the loop; the
    vector is normalised once at the end.  The transition list is partitioned
    once and kept.  An account's out-edges are dealt over parts of about
    ``part_edges``, and its value is sent to each part, so that an account that
    pays millions of others does not land in one task.
    Every ``rounds_per_check`` rounds the values are checkpointed and the L1
    change of the last round is tested against ``tol``.  Each round shrinks the
    change by the damping factor at least, so the loop ends.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    w = edges.where(F.col("amount") > 0).groupBy("src", "dst").agg(F.sum("amount").cast("double").alias("w"))
    nodes = w.select(F.col("src").alias("node")).unionByName(w.select(F.col("dst").alias("node"))).distinct()
    nodes = nodes.checkpoint()
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "account string, rank double")
    out = w.groupBy("src").agg(F.sum("w").alias("wsum"), F.ceil(F.count(F.lit(1)) / part_edges).cast("int").alias("parts"))
    trans = w.join(out, "src").select(
        "src", F.pmod(F.xxhash64("dst"), F.col("parts")).cast("int").alias("part"), "dst", (F.col("w") / F.col("wsum")).alias("p"))
    trans = trans.repartition("src", "part").checkpoint()
    # accounts that pay nobody have no parts
    nodes = nodes.join(out.select(F.col("src").alias("node"), "parts"), "node", "left").checkpoint()
    zero = nodes.select("node", "parts", F.lit(0.0).alias("c"))

    def step(x: DataFrame) -> DataFrame:
        sent = x.where("parts > 0").select(
            F.col("node").alias("src"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "x")
        contrib = trans.join(sent, ["src", "part"]).select(
            F.col("dst").alias("node"), F.lit(None).cast("int").alias("parts"), (F.col("p") * F.col("x")).alias("c"))
        total = contrib.unionByName(zero).groupBy("node").agg(F.max("parts").alias("parts"), F.sum("c").alias("c"))
        return total.select("node", "parts", ((1 - damping) / n + damping * F.col("c")).alias("x"))

    x = nodes.select("node", "parts", F.lit(1.0 / n).alias("x"))
    while True:
        for _ in range(rounds_per_check - 1):
            x = step(x)
        prev = x.checkpoint()
        x = step(prev).checkpoint()
        delta = x.join(prev.select("node", F.col("x").alias("old")), "node").agg(
            F.sum(F.abs(F.col("x") - F.col("old")))).first()[0]
        if delta < tol:
            break
    total = x.agg(F.sum("x")).first()[0]
    return x.select(F.col("node").alias("account"), (F.col("x") / F.lit(total)).alias("rank"))


# ------------------------------------------------------------------ tracing


def trace_from(edges: DataFrame, start: str, max_hops: int = 4) -> DataFrame:
    """Accounts reachable from ``start`` along payer -> payee edges within ``max_hops``, with the
    shortest hop count (breadth-first, one join per hop)."""
    spark = edges.sparkSession
    checkpoint_root(spark)
    links = edges.select("src", "dst").distinct().checkpoint()
    visited = spark.createDataFrame([(start, 0)], "account string, hops int")
    frontier = visited.select("account")
    for hop in range(1, max_hops + 1):
        nxt = links.join(frontier, links["src"] == frontier["account"]).select(F.col("dst").alias("account")) \
            .distinct().join(visited.select("account"), "account", "left_anti")
        nxt = nxt.checkpoint()
        visited = visited.unionByName(nxt.withColumn("hops", F.lit(hop))).checkpoint()
        frontier = nxt
    return visited.where(F.col("account") != start)


def money_trail(transfers: DataFrame, start: str) -> DataFrame:
    """Cards that money from ``start`` can have reached: (card, arrived, txn_seq, from_card).

    ``transfers`` are those of :func:`card_transfers`.  A card passes the money on only by transfers
    later than its arrival, and ``arrived`` is the earliest time possible.  Each round follows the
    transfers of the cards that the money reached earlier than known before.  Of these it takes only
    the ones between the new arrival and the former one, so every transfer is followed once at most.
    """
    checkpoint_root(transfers.sparkSession)
    via = F.struct(F.col("TxnTime").alias("time"), F.col("TxnSeq").alias("seq"), F.col("src").alias("sender"))
    moves = transfers.where(F.col("dst") != start).select("src", F.col("dst").alias("card"), via.alias("via")).checkpoint()
    first = moves.where(F.col("src") == start).groupBy("card").agg(F.min("via").alias("via"))
    reached = first.withColumn("before", F.lit(None).cast("timestamp")).checkpoint()
    earlier = F.col("before").isNull() | (F.col("via.time") < F.col("before"))
    while not reached.where(earlier).isEmpty():
        holders = reached.where(earlier).select(F.col("card").alias("src"), F.col("via.time").alias("since"), "before")
        passed = moves.join(holders, "src").where("via.time > since and (before is null or via.time <= before)")
        known = reached.select("card", "via", F.col("via.time").alias("before"))
        reached = known.unionByName(passed.select("card", "via"), allowMissingColumns=True).groupBy("card").agg(
            F.min("via").alias("via"), F.max("before").alias("before")).checkpoint()
    return reached.select("card", F.col("via.time").alias("arrived"), F.col("via.seq").alias("txn_seq"), F.col("via.sender").alias("from_card"))


# ------------------------------------------------------------------ entry points


def money_flow_components_report(spark: SparkSession, root: str) -> DataFrame:
    """Accounts grouped into components linked by any transfer, settlement or cheque."""
    return connected_components(payment_edges_from(spark, root))


def money_flow_rank_report(spark: SparkSession, root: str) -> DataFrame:
    """Accounts ranked by weighted PageRank over the payment graph."""
    return weighted_pagerank(payment_edges_from(spark, root))


def fund_trace_from_account_report(spark: SparkSession, root: str, start: str = "0900000000017",
                                   max_hops: int = 4) -> DataFrame:
    """Every account reachable from ``start`` (default: the house account) within four payment hops."""
    return trace_from(payment_edges_from(spark, root), start, max_hops)


def card_transfer_rings_report(spark: SparkSession, root: str) -> DataFrame:
    """Cards that pass money round in circles through card-to-card transfers."""
    return card_transfer_rings(read_table(spark, root, "card_txns"))


def card_money_trail_report(spark: SparkSession, root: str, start: str = "9901000000000001") -> DataFrame:
    """Every card that money from the card ``start`` can have reached in time order, with the earliest transfer that brings it."""
    return money_trail(card_transfers(read_table(spark, root, "card_txns")), start)
