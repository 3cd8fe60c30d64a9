-- Row counts of each dated table on the latest day that all seven dated tables have.
WITH d AS (
  SELECT max(business_date) AS day FROM (
    SELECT business_date FROM card_txns INTERSECT SELECT business_date FROM ach_credits
    INTERSECT SELECT business_date FROM ach_debits INTERSECT SELECT business_date FROM cheques
    INTERSECT SELECT business_date FROM cheque_postings INTERSECT SELECT business_date FROM rtgs_messages
    INTERSECT SELECT business_date FROM merchant_settlements)
)
SELECT 'card_txns' AS table_name, d.day AS business_date, (SELECT count(*) FROM card_txns WHERE business_date = d.day) AS row_count FROM d
UNION ALL SELECT 'ach_credits', d.day, (SELECT count(*) FROM ach_credits WHERE business_date = d.day) FROM d
UNION ALL SELECT 'ach_debits', d.day, (SELECT count(*) FROM ach_debits WHERE business_date = d.day) FROM d
UNION ALL SELECT 'cheques', d.day, (SELECT count(*) FROM cheques WHERE business_date = d.day) FROM d
UNION ALL SELECT 'cheque_postings', d.day, (SELECT count(*) FROM cheque_postings WHERE business_date = d.day) FROM d
UNION ALL SELECT 'rtgs_messages', d.day, (SELECT count(*) FROM rtgs_messages WHERE business_date = d.day) FROM d
UNION ALL SELECT 'merchant_settlements', d.day, (SELECT count(*) FROM merchant_settlements WHERE business_date = d.day) FROM d
