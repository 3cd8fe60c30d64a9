-- Every transaction with its card's registry rows (NULLs when the card is unknown).
WITH reg AS (
  SELECT 'debit' AS card_table, trim(CARDNO, ' ') AS cardno, ACNO AS acno, BRANCH AS branch, CUSTNO AS custno FROM debit_cards
  UNION ALL SELECT 'voucher', trim(CARDNO, ' '), ACNO, BRANCH, CUSTNO FROM voucher_cards
  UNION ALL SELECT 'gift', trim(CARDNO, ' '), ACNO, BRANCH, CAST(NULL AS VARCHAR) FROM gift_cards
)
SELECT t.TxnSeq, t.business_date, trim(t.CardNo, ' ') AS pan, r.card_table, r.acno, r.custno,
       r.branch AS card_branch
FROM card_txns t LEFT JOIN reg r ON r.cardno = trim(t.CardNo, ' ')
