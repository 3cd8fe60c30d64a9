-- Share of successful purchase value made with other banks' cards, per acquirer and day.
WITH t AS (
  SELECT business_date, AcquireBankCode, Amount, trim(CardNo, ' ') AS pan,
         trim(SuccessOrFailure, ' ') = 'S' AND left(trim(ProcessCode, ' '), 2) = '00' AS purchase
  FROM card_txns WHERE CardNo IS NOT NULL
), a AS (
  SELECT business_date, AcquireBankCode AS acquirer,
         CAST(coalesce(sum(Amount) FILTER (WHERE purchase), 0) AS DECIMAL(38,0)) AS total,
         CAST(coalesce(sum(Amount) FILTER (WHERE purchase AND NOT starts_with(pan, '990100')), 0)
              AS DECIMAL(38,0)) AS "foreign"
  FROM t GROUP BY business_date, AcquireBankCode
)
SELECT business_date, acquirer, total, "foreign",
       CASE WHEN total <> 0 THEN CAST("foreign" AS DOUBLE) / CAST(total AS DOUBLE) END AS share
FROM a
