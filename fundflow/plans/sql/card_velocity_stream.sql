-- Fixed 10-minute UTC windows holding five or more successful transactions of one card.
WITH ok AS (
  SELECT DISTINCT ON (TxnSeq) trim(CardNo, ' ') AS pan, epoch_us(TxnTime) AS us
  FROM card_txns WHERE trim(SuccessOrFailure, ' ') = 'S' AND CardNo IS NOT NULL
)
SELECT pan, make_timestamp(CAST(floor(us / 600000000) * 600000000 AS BIGINT)) AS window_start, count(*) AS txns
FROM ok GROUP BY 1, 2 HAVING count(*) >= 5
