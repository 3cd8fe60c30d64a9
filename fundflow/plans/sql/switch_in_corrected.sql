-- Card-switch inflows per padded branch, party and BIN, destination BIN from the destination card.
WITH reg AS (
  SELECT trim(CARDNO, ' ') AS cardno, ACNO AS acno, BRANCH AS branch, CUSTNO AS custno FROM debit_cards
  UNION ALL SELECT trim(CARDNO, ' '), ACNO, BRANCH, CUSTNO FROM voucher_cards
  UNION ALL SELECT trim(CARDNO, ' '), ACNO, BRANCH, CAST(NULL AS VARCHAR) FROM gift_cards
), t AS (
  SELECT business_date, trim(CardNo, ' ') AS pan, left(trim(CardNo, ' '), 6) AS bin,
         left(trim(DestPan, ' '), 6) AS dest_bin, left(trim(ProcessCode, ' '), 2) AS proc,
         trim(LocalOrShetab, ' ') AS net, Branch, Amount
  FROM card_txns
  WHERE trim(SuccessOrFailure, ' ') = 'S' AND Amount > 0
), kept AS (
  SELECT * FROM t
  WHERE net = 'Lo' AND ((proc = '47' AND bin = '990100') OR (proc = '19' AND bin <> '990100'))
), j AS (
  SELECT k.business_date,
         CASE WHEN k.bin <> '990100' THEN right('0000' || trim(k.Branch, ' '), 4)
              ELSE right('0000' || r.branch, 4) END AS branch,
         CASE WHEN r.custno IS NULL THEN k.pan ELSE r.acno END AS party,
         CASE WHEN k.proc = '19' THEN k.bin ELSE k.dest_bin END AS bank, k.Amount
  FROM kept k LEFT JOIN reg r ON r.cardno = k.pan
)
SELECT business_date, 'switch_in' AS flow, 'Shetab' AS source, 'I' AS direction, party, bank, branch,
       CAST(sum(Amount) AS DECIMAL(30,0)) AS amount
FROM j
GROUP BY business_date, party, bank, branch
