-- Daily inflow, outflow and net towards each other bank, whose codes become names in one spelling.
WITH names AS (
  SELECT trim(TableName, ' ') || '/' || trim(FieldName, ' ') AS list, trim(ValueCode, ' ') AS code,
         min(translate(trim(Description, ' '), 'كي', 'کی')) AS name
  FROM code_list GROUP BY 1, 2
), paid AS (
  SELECT business_date, 'PAYA/BANK_CODE' AS list, trim(SenderBank, ' ') AS code, Amount AS paid_in, 0 AS paid_out
  FROM ach_credits
  UNION ALL SELECT business_date, 'PAYA/BANK_CODE', trim(ReceiverBank, ' '), 0, Amount FROM ach_debits
  UNION ALL SELECT business_date, NULL, translate(trim(OrderBankName, ' '), 'كي', 'کی'), Amount, 0
  FROM cheques WHERE contains(ChqFinalStat, 'تا') AND trim(BenefBankCode, ' ') = 'OWNBZZHQXXX'
  UNION ALL SELECT business_date, 'SATNA/BIC_CODE', trim(BenefBankCode, ' '), 0, Amount
  FROM cheques WHERE contains(ChqFinalStat, 'تا') AND trim(BenefBankCode, ' ') <> 'OWNBZZHQXXX'
  UNION ALL SELECT business_date, 'SATNA/BIC_CODE', trim(OrderOfSwiftCode, ' '), Amount, 0
  FROM rtgs_messages WHERE trim(BeneficiarySwiftCode, ' ') = 'OWNBZZHQXXX'
  UNION ALL SELECT business_date, 'SATNA/BIC_CODE', trim(BeneficiarySwiftCode, ' '), 0, Amount
  FROM rtgs_messages WHERE trim(OrderOfSwiftCode, ' ') = 'OWNBZZHQXXX'
)
SELECT business_date, coalesce(n.name, p.code) AS bank, coalesce(sum(paid_in), 0) AS inflow,
       coalesce(sum(paid_out), 0) AS outflow, coalesce(sum(paid_in), 0) - coalesce(sum(paid_out), 0) AS net
FROM paid p LEFT JOIN names n ON n.list = p.list AND n.code = p.code
GROUP BY business_date, coalesce(n.name, p.code)
