-- Cleared coded cheques paid into own customers' accounts.
SELECT business_date, 'cheque_in_coded' AS flow, 'chakavak_rz' AS source, 'I' AS direction,
       right(rtrim(BenefSheba, ' '), 13) AS party, OrderBankName AS bank,
       right('0000' || BenefBrCode, 4) AS branch, CAST(sum(Amount) AS DECIMAL(30,0)) AS amount
FROM cheques
WHERE BenefBankCode = 'OWNBZZHQXXX' AND contains(ChqFinalStat, 'تا')
  AND contains(ChqType, 'رمز') AND BenefMeliCode <> '19000000001'
GROUP BY business_date, right(rtrim(BenefSheba, ' '), 13), OrderBankName, right('0000' || BenefBrCode, 4)
