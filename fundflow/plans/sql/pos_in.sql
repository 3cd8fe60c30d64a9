-- Merchant settlements per merchant account and payment provider (no filter).
SELECT business_date, 'pos_in' AS flow, 'Shaprak' AS source, 'I' AS direction,
       right(rtrim(IBAN, ' '), 13) AS party, PspCode AS bank, CAST(NULL AS VARCHAR) AS branch,
       CAST(sum(AmountShaparak) AS DECIMAL(30,0)) AS amount
FROM merchant_settlements
GROUP BY business_date, right(rtrim(IBAN, ' '), 13), PspCode
