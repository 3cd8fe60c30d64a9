-- Cards with five or more successful transactions in [t, t + 10 minutes) for one of their times t.
WITH ok AS (
  SELECT DISTINCT ON (TxnSeq) TxnSeq, trim(CardNo, ' ') AS pan, TxnTime, epoch_us(TxnTime) AS us
  FROM card_txns WHERE trim(SuccessOrFailure, ' ') = 'S' AND CardNo IS NOT NULL
), c AS (
  SELECT pan, TxnTime,
         count(*) OVER (PARTITION BY pan ORDER BY us RANGE BETWEEN CURRENT ROW AND 599999999 FOLLOWING) AS txns
  FROM ok
)
SELECT DISTINCT pan, TxnTime AS window_start, txns FROM c WHERE txns >= 5
