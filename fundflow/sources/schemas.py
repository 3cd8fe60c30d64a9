"""Declared schemas of the source tables.

Every source is read with these types, so identifiers stay strings (leading
zeros kept), money is ``decimal(20,0)`` in rials and day labels are strings.
Columns not listed here are not read.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(20, 0)


class SchemaMismatch(ValueError):
    """A declared column is missing from the files, or cannot take the declared type."""


def _schema(*cols: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


def _strings(*names: str) -> list[tuple[str, DataType]]:
    return [(n, StringType()) for n in names]


SCHEMAS: dict[str, StructType] = {
    "card_txns": _schema(
        ("TxnSeq", LongType()),
        ("business_date", StringType()),
        ("TxnTime", TimestampType()),
        *_strings(
            "CardNo",
            "DestPan",
            "Branch",
            "AcquireBankCode",
            "ProcessCode",
            "TerminalTypeCode",
            "LocalOrShetab",
            "SuccessOrFailure",
        ),
        ("Amount", MONEY),
        *_strings("TerminalId", "Rrn"),
    ),
    "ach_credits": _schema(
        *_strings("TrackID", "business_date", "RecAccNo", "SenderBank", "SenderIban", "SenderName"),
        ("Amount", MONEY),
        *_strings("Remark"),
    ),
    "ach_debits": _schema(
        *_strings(
            "TraceId", "business_date", "PayId", "SenderAccNo", "SenderBank", "ReceiverIban", "ReceiverBank"
        ),
        ("Amount", MONEY),
    ),
    "cheques": _schema(
        *_strings(
            "OrderTrackNo",
            "business_date",
            "Hisdate",
            "OrderBankName",
            "OrderBankBranch",
            "BenefBankCode",
            "BenefBrCode",
            "BenefSheba",
            "BenefMeliCode",
            "BenefName",
            "ChqType",
            "ChqFinalStat",
            "ChequeSerial",
        ),
        ("Amount", MONEY),
    ),
    "cheque_postings": _schema(
        *_strings("OptionInfo1", "business_date", "Acc"),
        ("TranAtmX", MONEY),
        ("PostSeq", LongType()),
        *_strings("DrCr"),
    ),
    "rtgs_messages": _schema(
        *_strings("MsgRef", "business_date"),
        ("ValueTime", TimestampType()),
        *_strings(
            "OrderOfSwiftCode",
            "OrderOfCommentAcno",
            "OrderOfName",
            "BeneficiarySwiftCode",
            "BeneficiaryCommentAcno",
            "BeneficiaryCommentShaba",
            "TransactionType",
        ),
        ("Amount", MONEY),
    ),
    "merchant_settlements": _schema(
        *_strings("SettleRef", "business_date", "IBAN", "PspCode", "MerchantId"),
        ("AmountShaparak", MONEY),
    ),
    "debit_cards": _schema(*_strings("CARDNO", "ACNO", "BRANCH", "CUSTNO", "CardStatus", "ExpiryYm")),
    "voucher_cards": _schema(*_strings("CARDNO", "ACNO", "BRANCH", "CUSTNO", "CardStatus", "ExpiryYm")),
    "gift_cards": _schema(*_strings("CARDNO", "ACNO", "BRANCH", "CUSTNO", "CardStatus", "ExpiryYm")),
    "accounts": _schema(*_strings("ACNO", "CUSTNO", "BRANCH", "AccType", "OpenDate")),
    "code_list": _schema(*_strings("TableName", "FieldName", "ValueCode", "Description")),
}

# Tables delivered once per business day (they carry ``business_date``).
DATED_TABLES = (
    "card_txns",
    "ach_credits",
    "ach_debits",
    "cheques",
    "cheque_postings",
    "rtgs_messages",
    "merchant_settlements",
)
# Registries and the code list: read in full for every run.
UNDATED_TABLES = ("debit_cards", "voucher_cards", "gift_cards", "accounts", "code_list")
# The three card registries, in the order the card lookup unions them.
CARD_TABLE_NAMES = ("debit_cards", "voucher_cards", "gift_cards")

# Columns a registry may lack: the gift registry's customer number is ignored.
OPTIONAL_COLUMNS = {"gift_cards": ("CUSTNO", "CardStatus", "ExpiryYm"),
                    "debit_cards": ("CardStatus", "ExpiryYm"),
                    "voucher_cards": ("CardStatus", "ExpiryYm")}
