-- The established and the corrected ledger compared per business day and flow.
WITH w AS (
  SELECT business_date, flow, sum(amount) AS amount, count(*) AS n, min(direction) AS direction FROM ledger GROUP BY ALL
), c AS (
  SELECT business_date, flow, sum(amount) AS amount, count(*) AS n, min(direction) AS direction FROM ledger_corrected GROUP BY ALL
)
SELECT business_date, flow, coalesce(w.amount, 0), coalesce(c.amount, 0), coalesce(c.amount, 0) - coalesce(w.amount, 0),
       coalesce(w.n, 0), coalesce(c.n, 0), w.direction, c.direction
FROM w FULL JOIN c USING (business_date, flow)
