-- Party-days whose inflow is at least four population standard deviations above the party's mean
-- daily inflow, every business day of the data counting (0 when the party has no inflow).
WITH days AS (SELECT DISTINCT business_date FROM ledger_corrected),
parties AS (SELECT DISTINCT party FROM ledger_corrected WHERE party IS NOT NULL),
x AS (
  SELECT party, business_date, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,0)) AS inflow
  FROM ledger_corrected WHERE direction = 'I' AND party IS NOT NULL
  GROUP BY party, business_date
), grid AS (
  SELECT p.party, d.business_date, coalesce(x.inflow, 0) AS inflow
  FROM parties p CROSS JOIN days d
  LEFT JOIN x ON x.party = p.party AND x.business_date = d.business_date
), s AS (
  SELECT *, avg(CAST(inflow AS DOUBLE)) OVER (PARTITION BY party) AS mean,
         stddev_pop(CAST(inflow AS DOUBLE)) OVER (PARTITION BY party) AS std
  FROM grid
)
SELECT party, business_date, CAST(inflow AS DECIMAL(38,0)) AS inflow, mean, std,
       (CAST(inflow AS DOUBLE) - mean) / std AS z
FROM s WHERE std > 0 AND (CAST(inflow AS DOUBLE) - mean) / std >= 4
