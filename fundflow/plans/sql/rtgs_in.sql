-- Settlement credits to the bank per ordering account and named ordering bank.
WITH dir AS (
  SELECT trim(ValueCode, ' ') AS bic, Description FROM code_list
  WHERE TableName = 'SATNA' AND FieldName = 'BIC_CODE'
), m AS (
  SELECT *, trim(OrderOfSwiftCode, ' ') AS bic FROM rtgs_messages
  WHERE BeneficiarySwiftCode = 'OWNBZZHQXXX' AND NOT starts_with(trim(OrderOfSwiftCode, ' '), 'CENBZZ')
    AND BeneficiaryCommentAcno <> '0900000000017' AND TransactionType <> 'i'
)
SELECT m.business_date, 'rtgs_in' AS flow, 'satna' AS source, 'I' AS direction, m.OrderOfCommentAcno AS party,
       coalesce(d.Description, m.bic) AS bank, CAST(NULL AS VARCHAR) AS branch,
       CAST(sum(m.Amount) AS DECIMAL(30,0)) AS amount
FROM m LEFT JOIN dir d ON d.bic = m.bic
GROUP BY m.business_date, m.OrderOfCommentAcno, coalesce(d.Description, m.bic)
