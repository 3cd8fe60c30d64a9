-- Rows, distinct rows and repeated rows per dated table and business day.
WITH u AS (
  SELECT 'card_txns' AS table_name, business_date, count(*) AS row_count,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM card_txns d WHERE d.business_date = c.business_date)) AS distinct_rows
  FROM card_txns c GROUP BY business_date
  UNION ALL
  SELECT 'ach_credits', business_date, count(*),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM ach_credits d WHERE d.business_date = c.business_date))
  FROM ach_credits c GROUP BY business_date
  UNION ALL
  SELECT 'ach_debits', business_date, count(*),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM ach_debits d WHERE d.business_date = c.business_date))
  FROM ach_debits c GROUP BY business_date
  UNION ALL
  SELECT 'cheques', business_date, count(*),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM cheques d WHERE d.business_date = c.business_date))
  FROM cheques c GROUP BY business_date
  UNION ALL
  SELECT 'cheque_postings', business_date, count(*),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM cheque_postings d WHERE d.business_date = c.business_date))
  FROM cheque_postings c GROUP BY business_date
  UNION ALL
  SELECT 'rtgs_messages', business_date, count(*),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM rtgs_messages d WHERE d.business_date = c.business_date))
  FROM rtgs_messages c GROUP BY business_date
  UNION ALL
  SELECT 'merchant_settlements', business_date, count(*),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM merchant_settlements d WHERE d.business_date = c.business_date))
  FROM merchant_settlements c GROUP BY business_date
)
SELECT table_name, business_date, row_count, distinct_rows, row_count - distinct_rows AS repeated FROM u
