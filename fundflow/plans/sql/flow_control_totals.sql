-- Control totals per business day and flow of the established ledger.
SELECT business_date, flow, CAST(sum(amount) AS DECIMAL(38,0)) AS total_amount,
       count(*) AS result_rows, count(amount) AS amount_rows
FROM ledger
GROUP BY business_date, flow
