-- Accounts reachable from the house account within four payer -> payee hops, with the fewest hops.
WITH RECURSIVE chq AS (
  SELECT c.business_date, trim(c.OrderTrackNo, ' ') AS track, c.BenefSheba FROM cheques c
), edges AS (
  SELECT DISTINCT src, dst FROM (
    SELECT right(trim(SenderIban, ' '), 13) AS src, right(trim(RecAccNo, ' '), 13) AS dst FROM ach_credits
    UNION ALL SELECT right(trim(SenderAccNo, ' '), 13), right(trim(ReceiverIban, ' '), 13) FROM ach_debits
    UNION ALL SELECT trim(OrderOfCommentAcno, ' '), right(trim(BeneficiaryCommentShaba, ' '), 13) FROM rtgs_messages
    UNION ALL SELECT trim(p.Acc, ' '), right(trim(c.BenefSheba, ' '), 13)
      FROM chq c JOIN cheque_postings p ON p.business_date = c.business_date AND trim(p.OptionInfo1, ' ') = c.track
  ) WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> '' AND dst <> ''
), walk(account, hops) AS (
  SELECT '0900000000017', 0
  UNION
  SELECT e.dst, w.hops + 1 FROM walk w JOIN edges e ON e.src = w.account WHERE w.hops < 4
)
SELECT account, CAST(min(hops) AS INTEGER) AS hops FROM walk WHERE account <> '0900000000017' GROUP BY account
