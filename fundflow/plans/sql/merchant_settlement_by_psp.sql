-- Daily settlement volume per payment provider.
SELECT business_date, PspCode AS psp, count(*) AS rows, count(DISTINCT right(trim(IBAN, ' '), 13)) AS merchants,
       CAST(sum(AmountShaparak) AS DECIMAL(38,0)) AS amount, count(*) FILTER (WHERE AmountShaparak < 0) AS adjustments
FROM merchant_settlements GROUP BY business_date, PspCode
