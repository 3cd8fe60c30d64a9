-- Switch-log rows failing validation, with the first failed rule.
SELECT TxnSeq, business_date, reason FROM (
  SELECT TxnSeq, business_date,
         CASE WHEN CardNo IS NULL OR NOT regexp_full_match(trim(CardNo, ' '), '[0-9]{16}') THEN 'card'
              WHEN Amount IS NULL THEN 'amount'
              WHEN ProcessCode IS NULL OR NOT regexp_full_match(trim(ProcessCode, ' '), '[0-9]{6}') THEN 'process'
              WHEN trim(SuccessOrFailure, ' ') IS NULL OR trim(SuccessOrFailure, ' ') NOT IN ('S', 'F', 'R') THEN 'status'
              WHEN trim(LocalOrShetab, ' ') IS NULL OR trim(LocalOrShetab, ' ') NOT IN ('Lo', 'si', 'sa') THEN 'network'
         END AS reason
  FROM card_txns
) WHERE reason IS NOT NULL
