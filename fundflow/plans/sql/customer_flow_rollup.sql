-- Money in and out per customer through the accounts they own.
WITH owners AS (
  SELECT DISTINCT trim(ACNO, ' ') AS acno, trim(CUSTNO, ' ') AS custno
  FROM accounts WHERE CUSTNO IS NOT NULL
)
SELECT o.custno,
       CAST(coalesce(sum(l.amount) FILTER (WHERE l.direction = 'I'), 0) AS DECIMAL(38,0)) AS inflow,
       CAST(coalesce(sum(l.amount) FILTER (WHERE l.direction = 'O'), 0) AS DECIMAL(38,0)) AS outflow,
       count(DISTINCT l.party) AS accounts
FROM ledger_corrected l JOIN owners o ON o.acno = l.party
GROUP BY o.custno
