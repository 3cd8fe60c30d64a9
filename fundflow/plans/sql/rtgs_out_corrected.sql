-- Settlement debits sent by the bank per ordering account and named beneficiary bank.
WITH dir AS (
  SELECT trim(ValueCode, ' ') AS bic, Description FROM code_list
  WHERE TableName = 'SATNA' AND FieldName = 'BIC_CODE'
), m AS (
  SELECT *, trim(BeneficiarySwiftCode, ' ') AS bic FROM rtgs_messages
  WHERE trim(OrderOfSwiftCode, ' ') = 'OWNBZZHQXXX' AND NOT starts_with(trim(BeneficiarySwiftCode, ' '), 'CENBZZ')
    AND OrderOfCommentAcno <> '0900000000017' AND TransactionType <> 'i'
)
SELECT m.business_date, 'rtgs_out' AS flow, 'satna' AS source, 'O' AS direction, m.OrderOfCommentAcno AS party,
       coalesce(d.Description, m.bic) AS bank, CAST(NULL AS VARCHAR) AS branch,
       CAST(sum(m.Amount) AS DECIMAL(30,0)) AS amount
FROM m LEFT JOIN dir d ON d.bic = m.bic
GROUP BY m.business_date, m.OrderOfCommentAcno, coalesce(d.Description, m.bic)
