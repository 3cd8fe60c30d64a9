-- Settlement messages naming a BIC missing from the bank directory, per day, side and BIC.
WITH dir AS (
  SELECT DISTINCT trim(ValueCode, ' ') AS bic FROM code_list WHERE TableName = 'SATNA' AND FieldName = 'BIC_CODE'
), s AS (
  SELECT business_date, 'order' AS side, trim(OrderOfSwiftCode, ' ') AS bic, Amount FROM rtgs_messages
  UNION ALL SELECT business_date, 'beneficiary', trim(BeneficiarySwiftCode, ' '), Amount FROM rtgs_messages
)
SELECT business_date, side, bic, count(*) AS messages, CAST(sum(Amount) AS DECIMAL(30,0)) AS amount
FROM s WHERE bic IS NOT NULL AND bic NOT IN (SELECT bic FROM dir)
GROUP BY business_date, side, bic
