-- Successful own-BIN card transactions on cards no registry knows, per day and card.
WITH reg AS (
  SELECT 'debit' AS card_table, trim(CARDNO, ' ') AS cardno, ACNO AS acno, BRANCH AS branch, CUSTNO AS custno FROM debit_cards
  UNION ALL SELECT 'voucher', trim(CARDNO, ' '), ACNO, BRANCH, CUSTNO FROM voucher_cards
  UNION ALL SELECT 'gift', trim(CARDNO, ' '), ACNO, BRANCH, CAST(NULL AS VARCHAR) FROM gift_cards
)
SELECT business_date, trim(CardNo, ' ') AS pan, count(*) AS txns, CAST(sum(Amount) AS DECIMAL(30,0)) AS amount
FROM card_txns
WHERE trim(SuccessOrFailure, ' ') = 'S' AND starts_with(trim(CardNo, ' '), '990100')
  AND trim(CardNo, ' ') NOT IN (SELECT cardno FROM reg)
GROUP BY business_date, trim(CardNo, ' ')
