-- Successful card volume per day by card kind.
WITH ok AS (
  SELECT DISTINCT ON (TxnSeq) business_date, trim(CardNo, ' ') AS pan, Amount
  FROM card_txns WHERE trim(SuccessOrFailure, ' ') = 'S' AND CardNo IS NOT NULL
), k AS (
  SELECT cardno, min(r) AS r FROM (
    SELECT trim(CARDNO, ' ') AS cardno, 1 AS r FROM debit_cards
    UNION ALL SELECT trim(CARDNO, ' '), 2 FROM voucher_cards
    UNION ALL SELECT trim(CARDNO, ' '), 3 FROM gift_cards) GROUP BY cardno
)
SELECT business_date,
       CASE k.r WHEN 1 THEN 'debit' WHEN 2 THEN 'voucher' WHEN 3 THEN 'gift'
                ELSE CASE WHEN starts_with(pan, '990100') THEN 'unknown' ELSE 'foreign' END END AS kind,
       count(*) AS txns, CAST(sum(Amount) AS DECIMAL(38,0)) AS amount
FROM ok LEFT JOIN k ON k.cardno = ok.pan
GROUP BY 1, 2
