-- Successful shop and internet purchases per card branch, customer and acquirer.
WITH reg AS (
  SELECT trim(CARDNO, ' ') AS cardno, ACNO AS acno, BRANCH AS branch, CUSTNO AS custno FROM debit_cards
  UNION ALL SELECT trim(CARDNO, ' '), ACNO, BRANCH, CUSTNO FROM voucher_cards
  UNION ALL SELECT trim(CARDNO, ' '), ACNO, BRANCH, CAST(NULL AS VARCHAR) FROM gift_cards
), t AS (
  SELECT business_date, trim(CardNo, ' ') AS pan, AcquireBankCode, Amount,
         trim(TerminalTypeCode, ' ') AS term, trim(LocalOrShetab, ' ') AS net,
         left(trim(ProcessCode, ' '), 2) AS proc
  FROM card_txns
  WHERE trim(SuccessOrFailure, ' ') = 'S'
), kept AS (
  SELECT * FROM t WHERE term = '14' OR (term IN ('59', '5') AND net = 'si' AND proc IN ('17', '00'))
)
SELECT k.business_date, 'pos_out' AS flow, 'Shaparak' AS source, 'O' AS direction,
       coalesce(nullif(rtrim(r.custno, ' '), ''), r.acno) AS party, k.AcquireBankCode AS bank,
       right('0000' || r.branch, 4) AS branch, CAST(sum(k.Amount) AS DECIMAL(30,0)) AS amount
FROM kept k LEFT JOIN reg r ON r.cardno = k.pan
GROUP BY k.business_date, coalesce(nullif(rtrim(r.custno, ' '), ''), r.acno), k.AcquireBankCode,
         right('0000' || r.branch, 4)
