-- Row counts of the three card registries and of their union.
SELECT 'debit' AS card_table, count(*) AS row_count FROM debit_cards
UNION ALL SELECT 'voucher', count(*) FROM voucher_cards
UNION ALL SELECT 'gift', count(*) FROM gift_cards
UNION ALL SELECT 'all', (SELECT count(*) FROM debit_cards) + (SELECT count(*) FROM voucher_cards)
                        + (SELECT count(*) FROM gift_cards)
