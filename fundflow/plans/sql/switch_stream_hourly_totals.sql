-- Successful card transactions per UTC hour and process class.
SELECT make_timestamp(CAST(floor(epoch_us(TxnTime) / 3600000000) * 3600000000 AS BIGINT)) AS window_start,
       left(trim(ProcessCode, ' '), 2) AS proc, count(*) AS txns, CAST(sum(Amount) AS DECIMAL(38,0)) AS amount
FROM card_txns WHERE trim(SuccessOrFailure, ' ') = 'S'
GROUP BY 1, 2
