-- Inflow and outflow per branch and day over the corrected ledger.
SELECT business_date, branch,
       CAST(coalesce(sum(amount) FILTER (WHERE direction = 'I'), 0) AS DECIMAL(38,0)) AS inflow,
       CAST(coalesce(sum(amount) FILTER (WHERE direction = 'O'), 0) AS DECIMAL(38,0)) AS outflow,
       count(DISTINCT flow) AS flows
FROM ledger_corrected WHERE branch IS NOT NULL
GROUP BY business_date, branch
