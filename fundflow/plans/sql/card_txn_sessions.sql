-- Card sessions separated by more than thirty minutes without a transaction.
WITH r AS (
  SELECT DISTINCT ON (TxnSeq) TxnSeq, trim(CardNo, ' ') AS pan, TxnTime, Amount
  FROM card_txns WHERE CardNo IS NOT NULL
), g AS (
  SELECT *, CASE WHEN lag(TxnTime) OVER w IS NULL OR TxnTime - lag(TxnTime) OVER w > INTERVAL 30 MINUTE
                 THEN 1 ELSE 0 END AS s
  FROM r WINDOW w AS (PARTITION BY pan ORDER BY TxnTime, TxnSeq)
), h AS (
  SELECT *, sum(s) OVER (PARTITION BY pan ORDER BY TxnTime, TxnSeq ROWS UNBOUNDED PRECEDING) AS sid FROM g
)
SELECT pan, min(TxnTime) AS session_start, max(TxnTime) AS session_end, count(*) AS txns,
       CAST(sum(Amount) AS DECIMAL(38,0)) AS amount
FROM h GROUP BY pan, sid
