-- Every source row behind every line of the corrected ledger, once for each lookup row that it matches.
WITH reg AS (
  SELECT trim(CARDNO, ' ') AS cardno, ACNO AS acno, BRANCH AS branch, CUSTNO AS custno FROM debit_cards
  UNION ALL SELECT trim(CARDNO, ' '), ACNO, BRANCH, CUSTNO FROM voucher_cards
  UNION ALL SELECT trim(CARDNO, ' '), ACNO, BRANCH, NULL FROM gift_cards
), names AS (
  SELECT trim(ValueCode, ' ') AS bic, Description AS name FROM code_list WHERE TableName = 'SATNA' AND FieldName = 'BIC_CODE'
), chq AS (
  SELECT *, contains(ChqType, 'رمز') AS coded FROM cheques WHERE contains(ChqFinalStat, 'تا')
), out_chq AS (
  SELECT * FROM chq
  WHERE BenefBankCode <> 'OWNBZZHQXXX' AND OrderBankBranch <> '201' AND NOT (contains(BenefName, 'بانک')
    OR contains(BenefName, 'بانك') OR contains(BenefName, 'خزانه') OR contains(BenefName, 'مبادلات'))
), posted AS (
  SELECT c.*, trim(p.Acc, ' ') AS acc, p.TranAtmX AS posted
  FROM out_chq c LEFT JOIN cheque_postings p
    ON p.business_date = c.business_date AND trim(p.OptionInfo1, ' ') = trim(c.OrderTrackNo, ' ')
), txn AS (
  SELECT *, trim(CardNo, ' ') AS pan, left(trim(CardNo, ' '), 6) AS bin, left(trim(ProcessCode, ' '), 2) AS proc,
         trim(TerminalTypeCode, ' ') AS term, trim(LocalOrShetab, ' ') AS net, left(trim(DestPan, ' '), 6) AS dest_bin
  FROM card_txns WHERE trim(SuccessOrFailure, ' ') = 'S'
), card AS (
  SELECT t.*, r.acno, r.custno, right('0000' || r.branch, 4) AS card_branch FROM txn t LEFT JOIN reg r ON r.cardno = t.pan
)
SELECT business_date, 'ach_in' AS flow, right(trim(RecAccNo, ' '), 13) AS party, SenderBank AS bank, NULL AS branch,
       TrackID AS source_ref, Amount AS amount
FROM ach_credits WHERE right(trim(RecAccNo, ' '), 13) <> '0900000000017'
UNION ALL
SELECT business_date, 'ach_out', right(trim(SenderAccNo, ' '), 13), SenderBank, NULL, PayId, Amount
FROM ach_debits WHERE right(trim(SenderAccNo, ' '), 13) <> '0900000000017'
UNION ALL
SELECT business_date, CASE WHEN coded THEN 'cheque_in_coded' ELSE 'cheque_in_plain' END, right(rtrim(BenefSheba, ' '), 13),
       OrderBankName, right('0000' || BenefBrCode, 4), OrderTrackNo, Amount
FROM chq WHERE coded IS NOT NULL AND BenefBankCode = 'OWNBZZHQXXX' AND BenefMeliCode <> '19000000001'
UNION ALL
SELECT business_date, 'cheque_out_plain', coalesce(acc, BenefMeliCode), BenefBankCode, right('0000' || OrderBankBranch, 4),
       OrderTrackNo, Amount
FROM (SELECT DISTINCT * EXCLUDE (posted) FROM posted WHERE NOT coded) LEFT JOIN accounts ON trim(ACNO, ' ') = acc
UNION ALL
SELECT business_date, 'cheque_out_coded', coalesce(acc, BenefMeliCode), BenefBankCode, right('0000' || OrderBankBranch, 4),
       OrderTrackNo, posted
FROM posted LEFT JOIN accounts ON trim(ACNO, ' ') = acc WHERE coded
UNION ALL
SELECT business_date, 'rtgs_in', right(trim(BeneficiaryCommentShaba, ' '), 13), coalesce(name, trim(OrderOfSwiftCode, ' ')), NULL,
       MsgRef, Amount
FROM rtgs_messages LEFT JOIN names ON bic = trim(OrderOfSwiftCode, ' ')
WHERE BeneficiarySwiftCode = 'OWNBZZHQXXX' AND NOT starts_with(trim(OrderOfSwiftCode, ' '), 'CENBZZ')
  AND BeneficiaryCommentAcno <> '0900000000017' AND TransactionType <> 'i'
UNION ALL
SELECT business_date, 'rtgs_out', OrderOfCommentAcno, coalesce(name, trim(BeneficiarySwiftCode, ' ')), NULL, MsgRef, Amount
FROM rtgs_messages LEFT JOIN names ON bic = trim(BeneficiarySwiftCode, ' ')
WHERE trim(OrderOfSwiftCode, ' ') = 'OWNBZZHQXXX' AND NOT starts_with(trim(BeneficiarySwiftCode, ' '), 'CENBZZ')
  AND OrderOfCommentAcno <> '0900000000017' AND TransactionType <> 'i'
UNION ALL
SELECT business_date, 'pos_in', right(trim(IBAN, ' '), 13), PspCode, NULL, SettleRef, AmountShaparak FROM merchant_settlements
UNION ALL
SELECT business_date, 'pos_out', coalesce(nullif(trim(custno, ' '), ''), acno), AcquireBankCode, card_branch,
       CAST(TxnSeq AS VARCHAR), Amount
FROM card WHERE term = '14' OR (term IN ('59', '5', '05') AND net = 'si' AND proc IN ('17', '00'))
UNION ALL
SELECT business_date, 'switch_in', CASE WHEN custno IS NULL THEN pan ELSE acno END,
       CASE WHEN proc = '19' THEN bin ELSE dest_bin END,
       CASE WHEN bin <> '990100' THEN right('0000' || trim(Branch, ' '), 4) ELSE card_branch END, CAST(TxnSeq AS VARCHAR), Amount
FROM card WHERE Amount > 0 AND net = 'Lo' AND ((proc = '47' AND bin = '990100') OR (proc = '19' AND bin <> '990100'))
UNION ALL
SELECT business_date, 'switch_out', CASE WHEN custno IS NULL THEN pan ELSE acno END,
       CASE WHEN proc = '46' THEN dest_bin ELSE AcquireBankCode END, card_branch, CAST(TxnSeq AS VARCHAR), Amount
FROM card WHERE Amount > 0 AND net <> 'Lo' AND bin = '990100'
  AND (proc IN ('46', '01') OR (proc = '17' AND term NOT IN ('14', '59', '5', '05')))
