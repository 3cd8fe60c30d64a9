-- The first ledger row of each flow by (business_date, party, bank, branch, amount), NULLs first.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY flow ORDER BY business_date ASC NULLS FIRST,
         party ASC NULLS FIRST, bank ASC NULLS FIRST, branch ASC NULLS FIRST, amount ASC NULLS FIRST) AS rn
  FROM ledger
)
SELECT business_date, flow, source, direction, party, bank, branch, amount FROM r WHERE rn = 1
