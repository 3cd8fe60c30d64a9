-- Control totals of a ledger written in two runs: the same as the per-day, per-flow totals of the ledger.
SELECT business_date, flow, CAST(sum(amount) AS DECIMAL(38,0)) AS total_amount,
       count(*) AS result_rows, count(amount) AS amount_rows
FROM ledger
GROUP BY business_date, flow
