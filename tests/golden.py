"""Hand-worked golden tables for the twelve flows.

Every row here is made up for the test.  In the text blocks ``~`` stands for a
space, ``\\N`` for NULL and ``#`` starts a note; ``{OK}``, ``{CODED}`` and
``{I2}`` stand for the cleared-status token, the coded-cheque token and the
Arabic-kaf spelling of "bank".
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from fundflow.rules import CLEARED_TOKEN, CODED_TOKEN, INSTITUTION_TOKENS, Rules
from fundflow.sources.schemas import SCHEMAS

DAY = "240101"

# Institution identifiers invented for these tables.
RULES = Rules(own_bic="OWNB", own_bin="999001", house_account="0000000000007", own_national_id="N11",
              central_prefix="CEN", central_bic_out="CEMB")

TABLES = {
    "ach_credits": """
RecAccNo,SenderBank,TrackID,Amount
~XX990000000000001~,B1,~240101a,100
0000000000001,B1,240102b,50
XX990000000000007,B1,240101c,9
\\N,B1,240101d,9
42,\\N,240101e,5
""",
    "ach_debits": """
SenderAccNo,SenderBank,TraceId,PayId,Amount
XX990000000000002~,B2,240101,p1,70
0000000000007,B2,240101,p2,9
""",
    "merchant_settlements": """
IBAN,PspCode,SettleRef,AmountShaparak
XX990000000000007~,P1,s1,30
0000000000007,P1,s2,-10
""",
    "cheques": """
OrderTrackNo,OrderBankName,OrderBankBranch,BenefBankCode,BenefBrCode,BenefSheba,BenefMeliCode,BenefName,ChqType,ChqFinalStat,Amount
T1,B1,9,OWNB,12345,A1~,N1,x,plain,{OK},10
T2,B1,9,OWNB,7,A1,N1,x,a{CODED}b,{OK},20
T3,B1,9,OWNB,7,A1,N11,x,plain,{OK},9
T4,B1,9,OWNB,7,A1,N1,x,plain,returned,9
~T5,Own,31,BNK1,1,Z,N5,x,plain,{OK},100
T6,Own,31,BNK1,2,Z,N6,x,plain,{OK},200
T7,Own,0201,BNK1,1,Z,N7,x,plain,{OK},300
T8,Own,201,BNK1,1,Z,N8,x,plain,{OK},9
T9,Own,31,BNK1,1,Z,N9,a{I2}b,plain,{OK},9
T10,Own,31,BNK1,1,Z,N9,\\N,plain,{OK},9
T11,Own,31,BNK1,1,Z,N2,x,{CODED},{OK},999
T12,Own,31,BNK1,1,Z,N3,x,{CODED},{OK},999
""",
    "cheque_postings": """
OptionInfo1,Acc,PostSeq,TranAtmX
T5~,~A1,1,60
T5,A1,2,40
T6,A1,3,200
T11,A2,4,15
T11,A2,5,25
""",
    "accounts": """
ACNO,CUSTNO
A1~,C1
""",
    "code_list": """
TableName,FieldName,ValueCode,Description
SATNA,BIC_CODE,~BNK1,First
OTHER,BIC_CODE,BNK2,Wrong
""",
    "rtgs_messages": """
MsgRef,OrderOfSwiftCode,OrderOfCommentAcno,BeneficiarySwiftCode,BeneficiaryCommentAcno,BeneficiaryCommentShaba,TransactionType,Amount
m1,BNK1~,R1,OWNB,A1,A1,c,10
m2,BNK2,R2,OWNB,A1,A1,I,20
m3,CENB,R3,OWNB,A1,A1,c,30
m4,CEMB,R4,OWNB,A1,A1,c,40
m5,BNK1,R1,OWNB,A1,A1,i,9
m6,BNK1,R1,OWNB,0000000000007,A1,c,9
m7,OWNB,A1,BNK1,R5,R5,c,50
""",
    "debit_cards": """
CARDNO,ACNO,BRANCH,CUSTNO
~99900101~,A1,7,C1
99900104,A1,07,C1
""",
    "voucher_cards": """
CARDNO,ACNO,BRANCH,CUSTNO
99900102,A2,8,~
""",
    "gift_cards": """
CARDNO,ACNO,BRANCH
99900103,A3,9
""",
    "card_txns": """
TxnSeq,CardNo,DestPan,Branch,AcquireBankCode,ProcessCode,TerminalTypeCode,LocalOrShetab,SuccessOrFailure,Amount
1,99900101,\\N,1,Q,000000,14,si,S~,100
2,99900101,\\N,1,Q,000000,14,si,S,-10
3,99900101,\\N,1,Q,000000,14,si,F,9
4,99900102,\\N,1,Q,000000,59,si,S,20
5,55500109,\\N,1,Q,000000,14,si,S,30
6,99900101,\\N,1,Q,170000,5,si,S,4
7,99900101,\\N,1,Q,170000,05,si,S,8
8,99900101,55500209,1,Q,470000,2,Lo,S,40
9,99900104,55500209,1,Q,470000,2,Lo,S,41
10,55500109,99900101,3,Q,190000,2,Lo,S,50
11,99900103,55500209,1,Q,460000,2,si,S,60
12,~99900101,\\N,1,Q,010000,2,si,S,70
13,99900102,\\N,1,Q,010000,2,si,S,0
""",
}

EXPECTED_AS_WRITTEN = """
flow,source,direction,party,bank,branch,amount
ach_in,paya,I,0000000000001,B1,\\N,150
ach_in,paya,I,42,\\N,\\N,5
ach_out,paya,I,0000000000002,B2,\\N,70
cheque_in_plain,chakavak_non,I,A1,B1,2345,10
cheque_in_coded,chakavak_rz,I,A1,B1,0007,20
cheque_out_plain,chakavak_non,O,A1,Own,\\N,100
cheque_out_plain,chakavak_non,O,A1,Own,\\N,200
cheque_out_plain,chakavak_non,O,N7,Own,\\N,300
cheque_out_coded,chakavak_rz,O,A2,BNK1,0031,40
cheque_out_coded,chakavak_rz,O,N3,BNK1,0031,\\N
rtgs_in,satna,I,R1,First,\\N,10
rtgs_in,satna,I,R2,BNK2,\\N,20
rtgs_in,satna,I,R4,CEMB,\\N,40
rtgs_out,satna,I,R1,First,\\N,10
rtgs_out,satna,I,R2,BNK2,\\N,20
rtgs_out,satna,I,R3,CENB,\\N,30
pos_out,Shaparak,O,C1,Q,0007,94
pos_out,Shaparak,O,A2,Q,0008,20
pos_out,Shaparak,O,\\N,Q,\\N,30
pos_in,Shaprak,I,0000000000007,P1,\\N,20
switch_in,Shetab,I,A1,999001,0007,40
switch_in,Shetab,I,A1,999001,0007,41
switch_in,Shetab,I,55500109,555001,0003,50
switch_out,Shetab,O,A1,Q,7,4
switch_out,Shetab,O,99900103,999001,9,60
"""


def _value(text: str):
    text = text.replace("{OK}", CLEARED_TOKEN).replace("{CODED}", CODED_TOKEN)
    text = text.replace("{I2}", INSTITUTION_TOKENS[1]).replace("~", " ")
    return None if text == "\\N" else text


def parse(block: str) -> tuple[list[str], list[list]]:
    lines = [ln.split("#")[0].rstrip() for ln in block.strip().splitlines()]
    header = lines[0].split(",")
    return header, [[_value(v) for v in ln.split(",")] for ln in lines[1:] if ln]


def table(spark: SparkSession, name: str) -> DataFrame:
    """The golden table ``name`` with the declared schema; absent columns are NULL."""
    header, rows = parse(TABLES[name])
    schema = SCHEMAS[name]
    out = []
    for r in rows:
        values = dict(zip(header, r))
        row = []
        for f in schema.fields:
            v = values.get(f.name)
            if f.name == "business_date":
                v = DAY
            elif f.name in ("TxnTime", "ValueTime"):
                v = datetime(2024, 1, 1, 12, 0, 0)
            elif v is not None and f.dataType.typeName() == "decimal":
                v = Decimal(v)
            elif v is not None and f.dataType.typeName() == "long":
                v = int(v)
            row.append(v)
        out.append(tuple(row))
    return spark.createDataFrame(out, schema)


def tables(spark: SparkSession) -> dict[str, DataFrame]:
    return {name: table(spark, name) for name in TABLES}


def expected_rows() -> list[tuple]:
    _, rows = parse(EXPECTED_AS_WRITTEN)
    return [(DAY, *r[:-1], None if r[-1] is None else int(r[-1])) for r in rows]
