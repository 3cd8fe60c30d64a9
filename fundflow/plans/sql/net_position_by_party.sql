-- Each party's daily inflow, outflow, net and number of rails over the corrected ledger.
SELECT business_date, party,
       CAST(coalesce(sum(amount) FILTER (WHERE direction = 'I'), 0) AS DECIMAL(38,0)) AS inflow,
       CAST(coalesce(sum(amount) FILTER (WHERE direction = 'O'), 0) AS DECIMAL(38,0)) AS outflow,
       CAST(coalesce(sum(amount) FILTER (WHERE direction = 'I'), 0)
            - coalesce(sum(amount) FILTER (WHERE direction = 'O'), 0) AS DECIMAL(38,0)) AS net,
       count(DISTINCT source) AS rails
FROM ledger_corrected WHERE party IS NOT NULL
GROUP BY business_date, party
