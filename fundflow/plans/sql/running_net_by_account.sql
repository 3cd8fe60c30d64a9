-- Each party's daily net and cumulative net position.
WITH d AS (
  SELECT party, business_date,
         CAST(sum(CASE WHEN direction = 'I' THEN coalesce(amount, 0)
                       WHEN direction = 'O' THEN -coalesce(amount, 0) ELSE 0 END) AS DECIMAL(38,0)) AS day_net
  FROM ledger_corrected WHERE party IS NOT NULL
  GROUP BY party, business_date
)
SELECT party, business_date, day_net,
       CAST(sum(day_net) OVER (PARTITION BY party ORDER BY business_date
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,0)) AS cum_net
FROM d
