-- Card-switch inflows per branch, party and BIN as established: the branch is padded after grouping.
WITH reg AS (
  SELECT trim(CARDNO, ' ') AS cardno, ACNO AS acno, BRANCH AS branch, CUSTNO AS custno FROM debit_cards
  UNION ALL SELECT trim(CARDNO, ' '), ACNO, BRANCH, CUSTNO FROM voucher_cards
  UNION ALL SELECT trim(CARDNO, ' '), ACNO, BRANCH, CAST(NULL AS VARCHAR) FROM gift_cards
), t AS (
  SELECT business_date, rtrim(CardNo, ' ') AS pan, left(rtrim(CardNo, ' '), 6) AS bin,
         left(rtrim(ProcessCode, ' '), 2) AS proc, trim(LocalOrShetab, ' ') AS net, Branch, Amount
  FROM card_txns
  WHERE trim(SuccessOrFailure, ' ') = 'S' AND Amount > 0
), kept AS (
  SELECT * FROM t
  WHERE net = 'Lo' AND ((proc = '47' AND bin = '990100') OR (proc = '19' AND bin <> '990100'))
), j AS (
  SELECT k.business_date, CASE WHEN k.bin <> '990100' THEN k.Branch ELSE r.branch END AS raw_branch,
         CASE WHEN r.custno IS NULL THEN k.pan ELSE r.acno END AS party, k.bin AS bank, k.Amount
  FROM kept k LEFT JOIN reg r ON r.cardno = k.pan
)
SELECT business_date, 'switch_in' AS flow, 'Shetab' AS source, 'I' AS direction, party, bank,
       right('0000' || raw_branch, 4) AS branch, CAST(sum(Amount) AS DECIMAL(30,0)) AS amount
FROM j
GROUP BY business_date, raw_branch, party, bank
