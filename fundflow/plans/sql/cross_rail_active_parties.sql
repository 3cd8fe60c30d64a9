-- Parties active on three or more rails over the whole period.
SELECT party, list_sort(array_agg(DISTINCT source)) AS sources,
       CAST(coalesce(sum(amount) FILTER (WHERE direction = 'I'), 0) AS DECIMAL(38,0)) AS inflow,
       CAST(coalesce(sum(amount) FILTER (WHERE direction = 'O'), 0) AS DECIMAL(38,0)) AS outflow
FROM ledger_corrected WHERE party IS NOT NULL
GROUP BY party
HAVING count(DISTINCT source) >= 3
