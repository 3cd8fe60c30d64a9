-- Row counts per dated table and day, and per undated table.
SELECT 'card_txns' AS table_name, business_date, count(*) AS row_count FROM card_txns GROUP BY business_date
UNION ALL SELECT 'ach_credits', business_date, count(*) FROM ach_credits GROUP BY business_date
UNION ALL SELECT 'ach_debits', business_date, count(*) FROM ach_debits GROUP BY business_date
UNION ALL SELECT 'cheques', business_date, count(*) FROM cheques GROUP BY business_date
UNION ALL SELECT 'cheque_postings', business_date, count(*) FROM cheque_postings GROUP BY business_date
UNION ALL SELECT 'rtgs_messages', business_date, count(*) FROM rtgs_messages GROUP BY business_date
UNION ALL SELECT 'merchant_settlements', business_date, count(*) FROM merchant_settlements GROUP BY business_date
UNION ALL SELECT 'debit_cards', NULL, count(*) FROM debit_cards
UNION ALL SELECT 'voucher_cards', NULL, count(*) FROM voucher_cards
UNION ALL SELECT 'gift_cards', NULL, count(*) FROM gift_cards
UNION ALL SELECT 'accounts', NULL, count(*) FROM accounts
UNION ALL SELECT 'code_list', NULL, count(*) FROM code_list
