-- Each day's inflow by the day on which it left again, paying out the oldest money first, day after day.
WITH RECURSIVE parties AS (
  SELECT trim(party, ' ') AS party, business_date, direction, amount FROM ledger_corrected WHERE trim(party, ' ') <> ''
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
), daily AS (
  SELECT coalesce(g.group_id, p.party) AS holder, business_date AS day,
    greatest(coalesce(sum(amount) FILTER (direction = 'I'), 0), 0) AS came,
    greatest(coalesce(sum(amount) FILTER (direction = 'O'), 0), 0) AS asked
  FROM parties p LEFT JOIN groups g ON g.id = p.party GROUP BY ALL
), numbered_days AS (
  SELECT *, row_number() OVER (PARTITION BY holder ORDER BY day) AS k,
    sum(came) OVER (PARTITION BY holder ORDER BY day) AS all_came FROM daily
), paid(holder, day, k, used_before, used) AS (
  SELECT holder, day, k, CAST(0 AS DECIMAL(38,0)), CAST(least(asked, all_came) AS DECIMAL(38,0)) FROM numbered_days WHERE k = 1
  UNION ALL
  SELECT d.holder, d.day, d.k, p.used, CAST(least(p.used + d.asked, d.all_came) AS DECIMAL(38,0))
  FROM paid p JOIN numbered_days d ON d.holder = p.holder AND d.k = p.k + 1
), matched AS (
  SELECT i.holder, i.day AS in_day, o.day AS out_day, least(i.all_came, o.used) - greatest(i.all_came - i.came, o.used_before) AS amount
  FROM numbered_days i JOIN paid o ON o.holder = i.holder AND o.k >= i.k
  UNION ALL
  SELECT i.holder, i.day, NULL, i.all_came - greatest(i.all_came - i.came, l.used)
  FROM numbered_days i JOIN (SELECT holder, max(used) AS used FROM paid GROUP BY holder) l USING (holder)
)
SELECT in_day, out_day, sum(amount) AS amount, count(DISTINCT holder) AS holders FROM matched WHERE amount > 0 GROUP BY in_day, out_day
