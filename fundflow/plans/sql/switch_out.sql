-- Non-local outflows from own cards per card branch, party and bank.
WITH reg AS (
  SELECT trim(CARDNO, ' ') AS cardno, ACNO AS acno, BRANCH AS branch, CUSTNO AS custno FROM debit_cards
  UNION ALL SELECT trim(CARDNO, ' '), ACNO, BRANCH, CUSTNO FROM voucher_cards
  UNION ALL SELECT trim(CARDNO, ' '), ACNO, BRANCH, CAST(NULL AS VARCHAR) FROM gift_cards
), t AS (
  SELECT business_date, rtrim(CardNo, ' ') AS pan, left(rtrim(CardNo, ' '), 6) AS bin,
         left(rtrim(ProcessCode, ' '), 2) AS proc, trim(TerminalTypeCode, ' ') AS term,
         trim(LocalOrShetab, ' ') AS net, AcquireBankCode, Amount
  FROM card_txns
  WHERE trim(SuccessOrFailure, ' ') = 'S' AND Amount > 0
), kept AS (
  SELECT * FROM t
  WHERE net <> 'Lo' AND bin = '990100' AND proc NOT IN ('00', '60', '47', '33')
    AND (proc IN ('46', '01') OR (proc = '17' AND term NOT IN ('14', '59', '05')))
)
SELECT k.business_date, 'switch_out' AS flow, 'Shetab' AS source, 'O' AS direction,
       CASE WHEN r.custno IS NULL THEN k.pan ELSE r.acno END AS party,
       CASE WHEN k.proc = '46' THEN k.bin ELSE k.AcquireBankCode END AS bank,
       r.branch AS branch, CAST(sum(k.Amount) AS DECIMAL(30,0)) AS amount
FROM kept k LEFT JOIN reg r ON r.cardno = k.pan
GROUP BY k.business_date, CASE WHEN r.custno IS NULL THEN k.pan ELSE r.acno END,
         CASE WHEN k.proc = '46' THEN k.bin ELSE k.AcquireBankCode END, r.branch
