-- Totals by day, rail and direction with subtotals (level 1, 2) and a grand total (level 3).
SELECT business_date, source, direction,
       CAST(grouping(business_date) + grouping(source) + grouping(direction) AS INTEGER) AS level,
       CAST(sum(amount) AS DECIMAL(38,0)) AS amount, count(*) AS rows
FROM ledger_corrected
GROUP BY ROLLUP (business_date, source, direction)
