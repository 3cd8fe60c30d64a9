"""The twelve daily flow reports and their corrected variants.

Each flow is a pure function of source DataFrames and :class:`Rules` that
returns the shared flow schema::

    business_date, flow, source, direction, party, bank, branch, amount decimal(30,0)

summed per business day, so one call reports any number of days.  Sources that
also carry an ``event_day`` are summed per business day and event day; sources
with a ``source_ref`` are not summed at all, so each row can be traced.  The
``as written`` flows reproduce the bank's established reports exactly,
including their known quirks (an outgoing report labelled ``I``, a branch
padded after grouping, ...); the ``*_corrected`` flows fix those quirks so that
inflows and outflows can be netted.

Scale notes:

* Card flows pre-aggregate transactions per (day, card, transaction-side key)
  *before* joining the card registry.  The switch log is the largest table
  and a single card can carry a large share of it; the pre-aggregation is
  combined map-side, so the join and the final shuffle see one row per card
  and key instead of one per transaction, and the hot card is no longer hot.
* Several card flows can run as one fused plan (:func:`card_flows`): one scan
  of the switch log, one registry join and one final aggregate.
* The account lookup of the outgoing cheque flows is reduced to a unique-key
  table of owner counts; amounts are weighted instead of fanned out.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundflow.functions import account_cut, contains_any, pad_code, prefix, strip, strip_left, strip_right
from fundflow.operators.aggregate import carried, flow_result, sum_by
from fundflow.operators.lookups import same_day_copy, with_account_fanout, with_bank_name, with_postings
from fundflow.operators.skew import salted_left_join
from fundflow.rules import Rules



def _null_str() -> Column:
    return F.lit(None).cast("string")

# --------------------------------------------------------------------------- ACH


def _same_day(event_day: Column, rules: Rules) -> Column:
    """The event-day test of ``Rules.event_day_filter`` (always true when the option is off)."""
    return (event_day == F.col("business_date")) if rules.event_day_filter else F.lit(True)


def _ach(df: DataFrame, account: Column, rules: Rules, flow: str, direction: str, event_day: Column) -> DataFrame:
    df = df.where(_same_day(event_day, rules))
    rows = df.select(
        *carried(df), account.alias("party"), F.col("SenderBank").alias("bank"), F.col("Amount")
    ).where(F.col("party") != rules.house_account)
    grouped = sum_by(rows, [*carried(df), "party", "bank"], "Amount").withColumn("branch", _null_str())
    return flow_result(grouped, flow, "paya", direction)


def ach_in(credits: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Incoming batched transfers per receiving account and sending bank (house account excluded)."""
    return _ach(credits, account_cut(strip("RecAccNo")), rules, "ach_in", "I", prefix(strip_left("TrackID"), 6))


def ach_out(debits: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Outgoing batched transfers per sending account and bank, labelled ``I`` as the bank's report does."""
    return _ach(debits, account_cut(strip("SenderAccNo")), rules, "ach_out", "I", strip("TraceId"))


def ach_out_corrected(debits: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Outgoing batched transfers labelled as outflows (``O``)."""
    return _ach(debits, account_cut(strip("SenderAccNo")), rules, "ach_out", "O", strip("TraceId"))


# ------------------------------------------------------------------- merchant (POS in)


def _pos_in(settlements: DataFrame, iban: Column, source: str) -> DataFrame:
    rows = settlements.select(
        *carried(settlements), account_cut(iban).alias("party"), F.col("PspCode").alias("bank"), "AmountShaparak"
    )
    grouped = sum_by(rows, [*carried(rows), "party", "bank"], "AmountShaparak").withColumn("branch", _null_str())
    return flow_result(grouped, "pos_in", source, "I")


def pos_in(settlements: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Merchant settlements per merchant account and provider; no filter, so the house account counts."""
    return _pos_in(settlements, strip_right("IBAN"), "Shaprak")


def pos_in_corrected(settlements: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Merchant settlements with the IBAN trimmed on both sides and the rail label unified."""
    return _pos_in(settlements, strip("IBAN"), "Shaparak")


# ------------------------------------------------------------------------ cheques


def _cleared(rules: Rules) -> Column:
    return F.col("ChqFinalStat").contains(rules.cleared_token) & _same_day(F.col("Hisdate"), rules)


def _coded(rules: Rules, coded: bool) -> Column:
    test = F.col("ChqType").contains(rules.coded_token)
    return test if coded else ~test


def _incoming_cheque_rows(cheques: DataFrame, rules: Rules) -> DataFrame:
    """Cleared cheques paid to own customers, keyed, with ``coded`` telling which report they feed
    (NULL when the type is NULL: such a row feeds neither)."""
    return cheques.where(
        (F.col("BenefBankCode") == rules.own_bic)
        & _cleared(rules)
        & (F.col("BenefMeliCode") != rules.own_national_id)
    ).select(
        *carried(cheques),
        F.col("ChqType").contains(rules.coded_token).alias("coded"),
        account_cut(strip_right("BenefSheba")).alias("party"),
        F.col("OrderBankName").alias("bank"),
        pad_code("BenefBrCode").alias("branch"),
        "Amount",
    )


def _cheque_in(cheques: DataFrame, rules: Rules, coded: bool, flow: str, source: str) -> DataFrame:
    rows = _incoming_cheque_rows(cheques, rules).where(F.col("coded") == coded)
    return flow_result(sum_by(rows, [*carried(rows), "party", "bank", "branch"], "Amount"), flow, source, "I")


def cheque_in_plain(cheques: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Cleared ordinary cheques paid into own customers' accounts."""
    return _cheque_in(cheques, rules, False, "cheque_in_plain", "chakavak_non")


def cheque_in_coded(cheques: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Cleared coded cheques paid into own customers' accounts."""
    return _cheque_in(cheques, rules, True, "cheque_in_coded", "chakavak_rz")


def cheque_in_flows(cheques: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Both incoming cheque reports from one scan and one aggregate; a row's type decides which
    report it feeds, so the result is the union of :func:`cheque_in_plain` and
    :func:`cheque_in_coded`."""
    rows = _incoming_cheque_rows(cheques, rules).where(F.col("coded").isNotNull())
    grouped = sum_by(rows, [*carried(rows), "coded", "party", "bank", "branch"], "Amount")
    coded = F.col("coded")
    return grouped.select(
        *carried(rows),
        F.when(coded, F.lit("cheque_in_coded")).otherwise(F.lit("cheque_in_plain")).alias("flow"),
        F.when(coded, F.lit("chakavak_rz")).otherwise(F.lit("chakavak_non")).alias("source"),
        F.lit("I").alias("direction"),
        "party", "bank", "branch",
        F.col("amount").cast("decimal(30,0)").alias("amount"),
    )


def outgoing_cheques(cheques: DataFrame, rules: Rules, coded: bool) -> DataFrame:
    """Cleared cheques paid to other banks, payee not an institution, drawer branch not excluded."""
    return cheques.where(
        (F.col("BenefBankCode") != rules.own_bic)
        & _cleared(rules)
        & ~contains_any("BenefName", rules.institution_tokens)
        & (F.col("OrderBankBranch") != rules.excluded_branch)
        & _coded(rules, coded)
    )


def _cheque_out(
    cheques: DataFrame,
    postings: DataFrame,
    accounts: DataFrame,
    rules: Rules,
    *,
    coded: bool,
    mode: str,
    bank: Column,
    branch: Column,
    amount: Column,
) -> DataFrame:
    base = outgoing_cheques(cheques, rules, coded)
    traced = "source_ref" in cheques.columns
    rows = with_account_fanout(with_postings(base, postings, "rows" if traced and mode == "sums" else mode), accounts, "acc")
    if traced:  # one row for each account row that the amount counts for
        rows = rows.withColumn("weight", F.explode(F.array_repeat(F.lit(1), F.col("weight").cast("int"))))
    return rows.select(
        *carried(cheques),
        F.coalesce(F.col("acc"), F.col("BenefMeliCode")).alias("party"),
        bank.alias("bank"),
        branch.alias("branch"),
        (amount * F.col("weight")).alias("amount"),
    )


def cheque_out_plain(
    cheques: DataFrame, postings: DataFrame, accounts: DataFrame, rules: Rules = Rules()
) -> DataFrame:
    """Cleared ordinary cheques paid to other banks, per debited account, as the bank's report groups them.

    Rows are the distinct (cheque row, debited account) pairs.  The report
    groups on the drawer bank and the padded payee branch, then blanks the
    branch, so output keys may repeat.
    """
    rows = _cheque_out(
        cheques, postings, accounts, rules, coded=False, mode="accounts",
        bank=F.col("OrderBankName"), branch=pad_code("BenefBrCode"), amount=F.col("Amount"),
    )
    grouped = sum_by(rows, [*carried(rows), "party", "bank", "branch"], "amount").withColumn("branch", _null_str())
    return flow_result(grouped, "cheque_out_plain", "chakavak_non", "O")


def cheque_out_plain_corrected(
    cheques: DataFrame, postings: DataFrame, accounts: DataFrame, rules: Rules = Rules()
) -> DataFrame:
    """Cleared ordinary cheques paid to other banks per debited account, payee bank and drawer branch."""
    rows = _cheque_out(
        cheques, postings, accounts, rules, coded=False, mode="accounts",
        bank=F.col("BenefBankCode"), branch=pad_code("OrderBankBranch"), amount=F.col("Amount"),
    )
    grouped = sum_by(rows, [*carried(rows), "party", "bank", "branch"], "amount")
    return flow_result(grouped, "cheque_out_plain", "chakavak_non", "O")


def cheque_out_coded(
    cheques: DataFrame, postings: DataFrame, accounts: DataFrame, rules: Rules = Rules()
) -> DataFrame:
    """Posted amounts of cleared coded cheques paid to other banks; NULL for a group never posted."""
    rows = _cheque_out(
        cheques, postings, accounts, rules, coded=True, mode="sums",
        bank=F.col("BenefBankCode"), branch=pad_code("OrderBankBranch"), amount=F.col("posted"),
    )
    grouped = sum_by(rows, [*carried(rows), "party", "bank", "branch"], "amount")
    return flow_result(grouped, "cheque_out_coded", "chakavak_rz", "O")


def cheque_out_flows(cheques: DataFrame, postings: DataFrame, accounts: DataFrame, rules: Rules = Rules(),
                     corrected: bool = False) -> DataFrame:
    """Both outgoing cheque reports (plain and coded) from one plan: the union of
    :func:`cheque_out_plain` (or its corrected form) and :func:`cheque_out_coded`.

    Distinct outgoing cheque rows are counted once (``copies``); postings are
    summed per (day, tracking number, account), which gives the plain report its
    distinct debited accounts and the coded report its posted sums.  One join to
    the postings and one to the account owner counts serve both reports.
    """
    coded = F.col("ChqType").contains(rules.coded_token)
    base = cheques.where(
        (F.col("BenefBankCode") != rules.own_bic)
        & _cleared(rules)
        & ~contains_any("BenefName", rules.institution_tokens)
        & (F.col("OrderBankBranch") != rules.excluded_branch)
        & coded.isNotNull()
    )
    rows = base.groupBy(*base.columns).agg(F.count(F.lit(1)).alias("copies")).withColumn("coded", coded)
    p = postings.groupBy(
        F.col("business_date").alias("_p_day"), strip("OptionInfo1").alias("_p_track"), strip("Acc").alias("acc")
    ).agg(F.sum("TranAtmX").alias("posted"))
    joined = rows.join(p, (rows["business_date"] == p["_p_day"]) & (strip(rows["OrderTrackNo"]) == p["_p_track"]),
                       "left").drop("_p_day", "_p_track")
    joined = with_account_fanout(joined, accounts, "acc")
    is_coded = F.col("coded")
    plain_bank = F.col("BenefBankCode") if corrected else F.col("OrderBankName")
    plain_branch = pad_code("OrderBankBranch") if corrected else pad_code("BenefBrCode")
    keyed = joined.select(
        *carried(cheques),
        "coded",
        F.coalesce(F.col("acc"), F.col("BenefMeliCode")).alias("party"),
        F.when(is_coded, F.col("BenefBankCode")).otherwise(plain_bank).alias("bank"),
        F.when(is_coded, pad_code("OrderBankBranch")).otherwise(plain_branch).alias("branch_key"),
        F.when(is_coded, F.col("posted") * F.col("copies") * F.col("weight"))
        .otherwise(F.col("Amount") * F.col("weight")).alias("amount"),
    )
    grouped = sum_by(keyed, [*carried(cheques), "coded", "party", "bank", "branch_key"], "amount")
    # the established plain report groups on the payee branch, then blanks it
    branch = F.col("branch_key") if corrected else F.when(is_coded, F.col("branch_key"))
    return grouped.select(
        *carried(cheques),
        F.when(is_coded, F.lit("cheque_out_coded")).otherwise(F.lit("cheque_out_plain")).alias("flow"),
        F.when(is_coded, F.lit("chakavak_rz")).otherwise(F.lit("chakavak_non")).alias("source"),
        F.lit("O").alias("direction"),
        F.col("party").cast("string").alias("party"),
        F.col("bank").cast("string").alias("bank"),
        branch.cast("string").alias("branch"),
        F.col("amount").cast("decimal(30,0)").alias("amount"),
    )


# --------------------------------------------------------------------------- RTGS


@dataclass(frozen=True)
class RtgsFlow:
    """One settlement flow: which messages it keeps, the BIC it names and the party it credits."""

    flow: str
    direction: str
    bic: Callable[[], Column]
    party: Callable[[], Column]
    keep: Callable[[Rules], Column]


def _credit_to_bank(rules: Rules, central: Callable[[Column], Column]) -> Callable[[Rules], Column]:
    return lambda r: (
        (F.col("BeneficiarySwiftCode") == rules.own_bic)
        & central(strip("OrderOfSwiftCode"))
        & (F.col("BeneficiaryCommentAcno") != rules.house_account)
        & (F.col("TransactionType") != "i")
    )


def rtgs_specs(rules: Rules, corrected: bool) -> list[RtgsFlow]:
    """The incoming and outgoing settlement flows, as established or corrected."""
    if not corrected:
        return [
            RtgsFlow("rtgs_in", "I", lambda: strip("OrderOfSwiftCode"), lambda: F.col("OrderOfCommentAcno"),
                     _credit_to_bank(rules, lambda bic: ~bic.startswith(rules.central_prefix))),
            RtgsFlow("rtgs_out", "I", lambda: strip("OrderOfSwiftCode"), lambda: F.col("OrderOfCommentAcno"),
                     _credit_to_bank(rules, lambda bic: bic != rules.central_bic_out)),
        ]
    return [
        RtgsFlow("rtgs_in", "I", lambda: strip("OrderOfSwiftCode"),
                 lambda: account_cut(strip("BeneficiaryCommentShaba")),
                 _credit_to_bank(rules, lambda bic: ~bic.startswith(rules.central_prefix))),
        RtgsFlow("rtgs_out", "O", lambda: strip("BeneficiarySwiftCode"), lambda: F.col("OrderOfCommentAcno"),
                 lambda r: ((strip("OrderOfSwiftCode") == rules.own_bic)
                            & ~strip("BeneficiarySwiftCode").startswith(rules.central_prefix)
                            & (F.col("OrderOfCommentAcno") != rules.house_account)
                            & (F.col("TransactionType") != "i"))),
    ]


def rtgs_flows(messages: DataFrame, codes: DataFrame, specs: Sequence[RtgsFlow], rules: Rules = Rules()) -> DataFrame:
    """Run one or more settlement flows as a single plan: one scan of the messages (a message may
    feed several flows), one bank-directory lookup, one grouped sum per (day, flow, party, bank)."""
    keeps, days = [s.keep(rules) for s in specs], carried(messages)
    if len(specs) == 1:
        rows = messages.where(keeps[0]).select(
            *days, F.lit(0).alias("spec"), specs[0].bic().alias("bic"), specs[0].party().alias("party"),
            "Amount")
    else:
        choices = F.array(*[
            F.when(keep, F.struct(F.lit(i).alias("spec"), s.bic().alias("bic"), s.party().alias("party")))
            for i, (s, keep) in enumerate(zip(specs, keeps))
        ])
        any_flow = keeps[0]
        for keep in keeps[1:]:
            any_flow = any_flow | keep
        rows = messages.where(any_flow).select(
            *days, "Amount", F.explode(choices).alias("m")
        ).where(F.col("m").isNotNull()).select(*days, "m.*", "Amount")
    named = with_bank_name(rows, codes, "bic").withColumn("bank", F.coalesce(F.col("bank_name"), F.col("bic")))
    grouped = sum_by(named, [*days, "spec", "party", "bank"], "Amount")

    def per_spec(value: Callable[[RtgsFlow], str]) -> Column:
        expr = None
        for i, s in enumerate(specs):
            cond = F.col("spec") == i
            expr = F.when(cond, F.lit(value(s))) if expr is None else expr.when(cond, F.lit(value(s)))
        return expr

    return grouped.select(
        *days, per_spec(lambda s: s.flow).alias("flow"), F.lit("satna").alias("source"),
        per_spec(lambda s: s.direction).alias("direction"), F.col("party").cast("string").alias("party"),
        F.col("bank").cast("string").alias("bank"), _null_str().alias("branch"),
        F.col("amount").cast("decimal(30,0)").alias("amount"),
    )


def rtgs_in(messages: DataFrame, codes: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Settlement credits to the bank per ordering account and named ordering bank (central bank excluded)."""
    return rtgs_flows(messages, codes, rtgs_specs(rules, corrected=False)[:1], rules)


def rtgs_out(messages: DataFrame, codes: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """The bank's 'outgoing' settlement report as established: credits to the bank excluding one
    mistyped central BIC, labelled ``I``.  Adding it to :func:`rtgs_in` double-counts."""
    return rtgs_flows(messages, codes, rtgs_specs(rules, corrected=False)[1:], rules)


def rtgs_in_corrected(messages: DataFrame, codes: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Settlement credits per own beneficiary account (cut from the IBAN) and named ordering bank."""
    return rtgs_flows(messages, codes, rtgs_specs(rules, corrected=True)[:1], rules)


def rtgs_out_corrected(messages: DataFrame, codes: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Settlement debits sent by the bank per ordering own account and named beneficiary bank."""
    return rtgs_flows(messages, codes, rtgs_specs(rules, corrected=True)[1:], rules)


# --------------------------------------------------------------------- card flows

Expr = Callable[[Rules], Column]


def _succeeded() -> Column:
    return strip("SuccessOrFailure") == "S"


def _term() -> Column:
    return strip("TerminalTypeCode")


def _net() -> Column:
    return strip("LocalOrShetab")


@dataclass(frozen=True)
class CardFlow:
    """One card-switch flow, split at the registry join.

    ``pan`` and ``keep`` and the transaction-side keys ``k`` (up to three) are
    evaluated on switch-log rows before the pre-aggregation.  ``party``,
    ``bank`` and ``branch_key`` are evaluated after the registry join, over
    ``pan``, ``k0``..``k2`` and the registry columns ``acno``, ``custno`` and
    ``card_branch``.  ``branch_out`` maps the grouped branch key to the
    reported branch (the as-written inflow report pads after grouping).
    """

    flow: str
    source: str
    direction: str
    pan: Expr
    keep: Expr
    k: tuple[Expr, ...]
    party: Expr
    bank: Expr
    branch_key: Expr
    branch_out: Callable[[Column], Column] = field(default=lambda c: c)


def _pos_keep(terms: Sequence[str]) -> Expr:
    def keep(rules: Rules) -> Column:
        proc = prefix(strip("ProcessCode"), 2)
        return _succeeded() & (
            (_term() == "14") | (_term().isin(*terms) & (_net() == "si") & proc.isin("17", "00"))
        )
    return keep


def _own_bin(pan: Column, rules: Rules) -> Column:
    return prefix(pan, 6) == rules.own_bin


def _switch_in_keep(pan: Callable[[], Column], proc: Callable[[], Column]) -> Expr:
    def keep(rules: Rules) -> Column:
        bin_ = prefix(pan(), 6)
        return (
            _succeeded()
            & (F.col("Amount") > 0)
            & (_net() == "Lo")
            & (((proc() == "47") & (bin_ == rules.own_bin)) | ((proc() == "19") & (bin_ != rules.own_bin)))
        )
    return keep


def _card_party_or_pan(rules: Rules) -> Column:
    return F.when(F.col("custno").isNull(), F.col("pan")).otherwise(F.col("acno"))


POS_OUT = CardFlow(
    "pos_out", "Shaparak", "O",
    pan=lambda r: strip("CardNo"),
    keep=_pos_keep(("59", "5")),
    k=(lambda r: F.col("AcquireBankCode"),),
    party=lambda r: F.coalesce(F.nullif(strip_right("custno"), F.lit("")), F.col("acno")),
    bank=lambda r: F.col("k0"),
    branch_key=lambda r: pad_code("card_branch"),
)

POS_OUT_CORRECTED = CardFlow(
    "pos_out", "Shaparak", "O",
    pan=lambda r: strip("CardNo"),
    keep=_pos_keep(("59", "5", "05")),
    k=(lambda r: F.col("AcquireBankCode"),),
    party=lambda r: F.coalesce(F.nullif(strip("custno"), F.lit("")), F.col("acno")),
    bank=lambda r: F.col("k0"),
    branch_key=lambda r: pad_code("card_branch"),
)

SWITCH_IN = CardFlow(
    "switch_in", "Shetab", "I",
    pan=lambda r: strip_right("CardNo"),
    keep=_switch_in_keep(lambda: strip_right("CardNo"), lambda: prefix(strip_right("ProcessCode"), 2)),
    # the transaction's branch, kept only for other banks' cards; the bank is the card's BIN
    k=(
        lambda r: F.when(~_own_bin(strip_right("CardNo"), r), F.col("Branch")),
        lambda r: prefix(strip_right("CardNo"), 6),
    ),
    party=_card_party_or_pan,
    bank=lambda r: F.col("k1"),
    branch_key=lambda r: F.when(~_own_bin(F.col("pan"), r), F.col("k0")).otherwise(F.col("card_branch")),
    branch_out=pad_code,
)

SWITCH_IN_CORRECTED = CardFlow(
    "switch_in", "Shetab", "I",
    pan=lambda r: strip("CardNo"),
    keep=_switch_in_keep(lambda: strip("CardNo"), lambda: prefix(strip("ProcessCode"), 2)),
    k=(
        lambda r: F.when(~_own_bin(strip("CardNo"), r), pad_code(strip("Branch"))),
        lambda r: F.when(prefix(strip("ProcessCode"), 2) == "19", prefix(strip("CardNo"), 6)).otherwise(
            prefix(strip("DestPan"), 6)
        ),
    ),
    party=_card_party_or_pan,
    bank=lambda r: F.col("k1"),
    branch_key=lambda r: F.when(~_own_bin(F.col("pan"), r), F.col("k0")).otherwise(pad_code("card_branch")),
)


def _switch_out_keep(pan: Callable[[], Column], proc: Callable[[], Column], skip_terms: Sequence[str],
                     skip_procs: Sequence[str]) -> Expr:
    def keep(rules: Rules) -> Column:
        test = (
            _succeeded()
            & (F.col("Amount") > 0)
            & (_net() != "Lo")
            & (prefix(pan(), 6) == rules.own_bin)
            & (proc().isin("46", "01") | ((proc() == "17") & ~_term().isin(*skip_terms)))
        )
        return test & ~proc().isin(*skip_procs) if skip_procs else test
    return keep


SWITCH_OUT = CardFlow(
    "switch_out", "Shetab", "O",
    pan=lambda r: strip_right("CardNo"),
    keep=_switch_out_keep(lambda: strip_right("CardNo"), lambda: prefix(strip_right("ProcessCode"), 2),
                          ("14", "59", "05"), ("00", "60", "47", "33")),
    k=(lambda r: F.when(prefix(strip_right("ProcessCode"), 2) == "46", prefix(strip_right("CardNo"), 6))
       .otherwise(F.col("AcquireBankCode")),),
    party=_card_party_or_pan,
    bank=lambda r: F.col("k0"),
    branch_key=lambda r: F.col("card_branch"),
)

SWITCH_OUT_CORRECTED = CardFlow(
    "switch_out", "Shetab", "O",
    pan=lambda r: strip("CardNo"),
    keep=_switch_out_keep(lambda: strip("CardNo"), lambda: prefix(strip("ProcessCode"), 2),
                          ("14", "59", "5", "05"), ()),
    k=(lambda r: F.when(prefix(strip("ProcessCode"), 2) == "46", prefix(strip("DestPan"), 6))
       .otherwise(F.col("AcquireBankCode")),),
    party=_card_party_or_pan,
    bank=lambda r: F.col("k0"),
    branch_key=lambda r: pad_code("card_branch"),
)


def _per_spec(specs: Sequence[CardFlow], value: Callable[[CardFlow], Column]) -> Column:
    if len(specs) == 1:
        return value(specs[0])
    expr = None
    for i, s in enumerate(specs):
        cond = F.col("spec") == i
        expr = F.when(cond, value(s)) if expr is None else expr.when(cond, value(s))
    return expr


def card_flows(txns: DataFrame, registry: DataFrame, specs: Sequence[CardFlow], rules: Rules = Rules()) -> DataFrame:
    """Run one or more card flows as a single plan over the switch log.

    One scan feeds every flow (a transaction may count in several); rows are
    pre-aggregated per (day, flow, card, transaction-side keys), joined once to
    the registry (each registry match adds a row), re-keyed per flow and summed.
    """
    days = carried(txns)
    needed = [*days, "CardNo", "DestPan", "Branch", "AcquireBankCode", "ProcessCode",
              "TerminalTypeCode", "LocalOrShetab", "SuccessOrFailure", "Amount"]
    base = txns.select(*needed)

    def keys(s: CardFlow) -> list[Column]:
        ks = [k(rules).cast("string") for k in s.k] + [_null_str()] * (3 - len(s.k))
        return [s.pan(rules).alias("pan")] + [k.alias(f"k{i}") for i, k in enumerate(ks)]

    keeps = [s.keep(rules) for s in specs]
    if len(specs) == 1:
        rows = base.where(keeps[0]).select(*days, F.lit(0).alias("spec"), *keys(specs[0]), "Amount")
    else:
        choices = F.array(*[
            F.when(keep, F.struct(F.lit(i).alias("spec"), *keys(s))) for i, (s, keep) in enumerate(zip(specs, keeps))
        ])
        any_flow = keeps[0]
        for keep in keeps[1:]:
            any_flow = any_flow | keep
        rows = base.where(any_flow).select(
            *days, "Amount", F.explode(choices).alias("m")
        ).where(F.col("m").isNotNull()).select(*days, "m.*", "Amount")

    pre = sum_by(rows, [*days, "spec", "pan", "k0", "k1", "k2"], "Amount")
    reg = registry.withColumnRenamed("branch", "card_branch")
    if "source_ref" in days:  # not summed, so a busy card's rows have to be split over tasks
        card, copy = (F.concat(*c) for c in ((["copy_day", "cardno"], ["business_date", "pan"]) if "copy_day" in reg.columns
                                             else (["cardno"], ["pan"])))
        joined = salted_left_join(pre.withColumn("_pan", copy), reg.withColumn("_card", card), "_pan", "_card", "source_ref")
    else:
        joined = pre.join(reg, same_day_copy(pre["pan"] == reg["cardno"], pre, reg), "left")
    keyed = joined.select(
        *days,
        "spec",
        _per_spec(specs, lambda s: s.party(rules)).alias("party"),
        _per_spec(specs, lambda s: s.bank(rules)).alias("bank"),
        _per_spec(specs, lambda s: s.branch_key(rules)).alias("branch_key"),
        "amount",
    )
    grouped = sum_by(keyed, [*days, "spec", "party", "bank", "branch_key"], "amount")
    return grouped.select(
        *days,
        _per_spec(specs, lambda s: F.lit(s.flow)).alias("flow"),
        _per_spec(specs, lambda s: F.lit(s.source)).alias("source"),
        _per_spec(specs, lambda s: F.lit(s.direction)).alias("direction"),
        F.col("party").cast("string").alias("party"),
        F.col("bank").cast("string").alias("bank"),
        _per_spec(specs, lambda s: s.branch_out(F.col("branch_key"))).cast("string").alias("branch"),
        F.col("amount").cast("decimal(30,0)").alias("amount"),
    )


def pos_out(txns: DataFrame, registry: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Successful shop and internet purchases per card branch, customer and acquirer."""
    return card_flows(txns, registry, [POS_OUT], rules)


def pos_out_corrected(txns: DataFrame, registry: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """As :func:`pos_out`, with both spellings of terminal type 5 and the customer trimmed on both sides."""
    return card_flows(txns, registry, [POS_OUT_CORRECTED], rules)


def switch_in(txns: DataFrame, registry: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Successful card-switch inflows per branch, party and BIN, as established (branch padded after grouping)."""
    return card_flows(txns, registry, [SWITCH_IN], rules)


def switch_in_corrected(txns: DataFrame, registry: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Card-switch inflows per padded branch, party and BIN, the destination BIN from the destination card."""
    return card_flows(txns, registry, [SWITCH_IN_CORRECTED], rules)


def switch_out(txns: DataFrame, registry: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Successful non-local outflows from own cards per card branch, party and bank."""
    return card_flows(txns, registry, [SWITCH_OUT], rules)


def switch_out_corrected(txns: DataFrame, registry: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Non-local outflows from own cards with consistent trimming, terminal codes and padded branch."""
    return card_flows(txns, registry, [SWITCH_OUT_CORRECTED], rules)
