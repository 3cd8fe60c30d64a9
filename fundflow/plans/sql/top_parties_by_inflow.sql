-- The ten parties with the largest inflow per day, ties broken by party.
WITH p AS (
  SELECT business_date, party, CAST(sum(amount) AS DECIMAL(38,0)) AS inflow
  FROM ledger_corrected WHERE direction = 'I' AND party IS NOT NULL
  GROUP BY business_date, party
), r AS (
  SELECT business_date, party, inflow,
         row_number() OVER (PARTITION BY business_date ORDER BY inflow DESC, party ASC) AS rank
  FROM p WHERE inflow IS NOT NULL
)
SELECT business_date, CAST(rank AS INTEGER) AS rank, party, inflow FROM r WHERE rank <= 10
