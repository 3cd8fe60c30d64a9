-- Each branch's inflow against the previous calendar day's.
WITH s AS (
  SELECT business_date, branch,
         CAST(coalesce(sum(amount) FILTER (WHERE direction = 'I'), 0) AS DECIMAL(38,0)) AS inflow
  FROM ledger_corrected WHERE branch IS NOT NULL
  GROUP BY business_date, branch
)
SELECT c.business_date, c.branch, c.inflow, p.inflow AS prev_inflow,
       CAST(c.inflow - p.inflow AS DECIMAL(38,0)) AS change
FROM s c LEFT JOIN s p
  ON p.branch = c.branch
 AND p.business_date = strftime(strptime('20' || c.business_date, '%Y%m%d') - INTERVAL 1 DAY, '%y%m%d')
