"""Business rules of the report: institution identifiers, code sets and text tokens.

All flows take a :class:`Rules` value instead of hard-coding constants, so one
code base can report for any bank.  ``Rules.from_conf`` reads overrides from
Spark configuration keys ``spark.fundflow.<field>`` so a cluster deployment can
set them without code changes.
"""

from __future__ import annotations

from dataclasses import dataclass, fields, replace

from pyspark.sql import SparkSession

# Persian text tokens, written as code points because the data is matched by
# exact code point with no Unicode normalisation.
CLEARED_TOKEN = "تا"  # "تا", the start of "confirmed" (تایید)
CODED_TOKEN = "رمز"  # "رمز", "code", marks a coded (guaranteed) cheque
RETURNED_TOKEN = "برگشت"  # "برگشت", "returned"
CONFIRMED_TOKEN = "تایید"  # "تایید", "confirmed": a cheque cleared for good
# Payee names that name an institution: "bank" with Persian kaf, "bank" with
# Arabic kaf, "treasury" and "exchanges", in this order.
INSTITUTION_TOKENS = (
    "بانک",
    "بانك",
    "خزانه",
    "مبادلات",
)


@dataclass(frozen=True)
class Rules:
    """Parameters of the flow reports.

    The institution identifiers default to those of the reporting bank in the
    bundled snapshot format; override them per deployment.
    """

    own_bic: str = "OWNBZZHQXXX"
    own_bin: str = "990100"
    house_account: str = "0900000000017"
    own_national_id: str = "19000000001"
    central_prefix: str = "CENBZZ"
    central_bic_out: str = "CENCZZHQXXX"
    excluded_branch: str = "201"
    cleared_token: str = CLEARED_TOKEN
    coded_token: str = CODED_TOKEN
    returned_token: str = RETURNED_TOKEN
    confirmed_token: str = CONFIRMED_TOKEN
    institution_tokens: tuple[str, ...] = INSTITUTION_TOKENS
    # Keep only rows whose own event day equals the snapshot day: ACH credits by
    # the first six characters of the left-trimmed TrackID, ACH debits by the
    # trimmed TraceId, cheques by Hisdate.  Off by default, so late rows count on
    # the day they are delivered.
    event_day_filter: bool = False
    # "as_written" reproduces the established reports; "corrected" fixes their
    # suspected logic errors (the ledger picks its flows by this mode)
    mode: str = "as_written"

    @classmethod
    def from_conf(cls, spark: SparkSession, base: Rules | None = None) -> Rules:
        """Rules with any ``spark.fundflow.<field>`` setting of the session applied."""
        rules = base or cls()
        changes = {}
        for f in fields(cls):
            value = spark.conf.get(f"spark.fundflow.{f.name}", None)
            if value is None:
                continue
            if f.name == "institution_tokens":
                changes[f.name] = tuple(value.split(","))
            elif f.name == "event_day_filter":
                changes[f.name] = value.strip().lower() == "true"
            else:
                changes[f.name] = value
        return replace(rules, **changes) if changes else rules
