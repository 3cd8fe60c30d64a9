-- One row per day and direction with a total column per rail.
SELECT business_date, direction,
       CAST(sum(amount) FILTER (WHERE source = 'paya') AS DECIMAL(38,0)) AS paya,
       CAST(sum(amount) FILTER (WHERE source = 'chakavak_non') AS DECIMAL(38,0)) AS chakavak_non,
       CAST(sum(amount) FILTER (WHERE source = 'chakavak_rz') AS DECIMAL(38,0)) AS chakavak_rz,
       CAST(sum(amount) FILTER (WHERE source = 'satna') AS DECIMAL(38,0)) AS satna,
       CAST(sum(amount) FILTER (WHERE source = 'Shaparak') AS DECIMAL(38,0)) AS Shaparak,
       CAST(sum(amount) FILTER (WHERE source = 'Shetab') AS DECIMAL(38,0)) AS Shetab
FROM ledger_corrected
GROUP BY business_date, direction
