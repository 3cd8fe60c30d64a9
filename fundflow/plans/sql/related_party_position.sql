-- Money in, out and net per group of connected clients.
WITH RECURSIVE parties AS (
  SELECT trim(party, ' ') AS party, direction, amount FROM ledger_corrected WHERE trim(party, ' ') <> ''
), rows_of_ids AS (
  SELECT [trim(ACNO, ' '), trim(CUSTNO, ' ')] AS ids FROM accounts
  UNION ALL SELECT [trim(CARDNO, ' '), trim(ACNO, ' '), trim(CUSTNO, ' ')] FROM debit_cards
  UNION ALL SELECT [trim(CARDNO, ' '), trim(ACNO, ' '), trim(CUSTNO, ' ')] FROM voucher_cards
  UNION ALL SELECT [trim(CARDNO, ' '), trim(ACNO, ' ')] FROM gift_cards
), numbered AS (
  SELECT row_number() OVER () AS r, ids FROM rows_of_ids
), members AS (
  SELECT DISTINCT r, id FROM (SELECT r, unnest(ids) AS id FROM numbered) WHERE id <> ''
), ties AS (
  SELECT DISTINCT a.id AS one, b.id AS other FROM members a JOIN members b USING (r)
), reach(id, other) AS (
  SELECT one, other FROM ties
  UNION
  SELECT r.id, t.other FROM reach r JOIN ties t ON t.one = r.other
), groups AS (
  SELECT id, min(other) AS group_id FROM reach GROUP BY id
), held AS (
  SELECT coalesce(g.group_id, p.party) AS group_id, p.* FROM parties p LEFT JOIN groups g ON g.id = p.party
)
SELECT group_id, count(DISTINCT party) AS parties,
  coalesce(sum(amount) FILTER (direction = 'I'), 0) AS inflow,
  coalesce(sum(amount) FILTER (direction = 'O'), 0) AS outflow,
  coalesce(sum(amount) FILTER (direction = 'I'), 0) - coalesce(sum(amount) FILTER (direction = 'O'), 0) AS net
FROM held GROUP BY group_id
