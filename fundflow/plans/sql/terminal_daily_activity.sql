-- Per terminal and day: transactions, successes, distinct cards and successful amount (rows with a card).
SELECT business_date, TerminalId AS terminal, count(*) AS txns,
       count(*) FILTER (WHERE trim(SuccessOrFailure, ' ') = 'S') AS successes,
       count(DISTINCT trim(CardNo, ' ')) AS cards,
       CAST(sum(Amount) FILTER (WHERE trim(SuccessOrFailure, ' ') = 'S') AS DECIMAL(38,0)) AS amount
FROM card_txns WHERE CardNo IS NOT NULL GROUP BY business_date, TerminalId
