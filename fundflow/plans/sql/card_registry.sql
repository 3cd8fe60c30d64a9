-- One card lookup from the three registries, card numbers trimmed, gift customers blanked.
SELECT 'debit' AS card_table, trim(CARDNO, ' ') AS cardno, ACNO AS acno, BRANCH AS branch, CUSTNO AS custno
FROM debit_cards
UNION ALL
SELECT 'voucher', trim(CARDNO, ' '), ACNO, BRANCH, CUSTNO FROM voucher_cards
UNION ALL
SELECT 'gift', trim(CARDNO, ' '), ACNO, BRANCH, CAST(NULL AS VARCHAR) FROM gift_cards
