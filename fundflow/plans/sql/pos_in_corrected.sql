-- Merchant settlements per merchant account and payment provider with the IBAN fully trimmed and the rail label unified.
SELECT business_date, 'pos_in' AS flow, 'Shaparak' AS source, 'I' AS direction,
       right(trim(IBAN, ' '), 13) AS party, PspCode AS bank, CAST(NULL AS VARCHAR) AS branch,
       CAST(sum(AmountShaparak) AS DECIMAL(30,0)) AS amount
FROM merchant_settlements
GROUP BY business_date, right(trim(IBAN, ' '), 13), PspCode
