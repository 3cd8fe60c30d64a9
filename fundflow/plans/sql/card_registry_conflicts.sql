-- Card numbers listed more than once across the registries.
WITH reg AS (
  SELECT 'debit' AS card_table, trim(CARDNO, ' ') AS cardno, BRANCH AS branch FROM debit_cards
  UNION ALL SELECT 'voucher', trim(CARDNO, ' '), BRANCH FROM voucher_cards
  UNION ALL SELECT 'gift', trim(CARDNO, ' '), BRANCH FROM gift_cards
)
SELECT cardno, count(*) AS listings, list_sort(array_agg(DISTINCT card_table)) AS tables,
       count(DISTINCT branch) AS branches
FROM reg GROUP BY cardno HAVING count(*) > 1
