-- Each account with the least account of its undirected payment component.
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
), und AS (
  SELECT src, dst FROM edges WHERE src <> dst UNION SELECT dst, src FROM edges WHERE src <> dst
), nodes AS (
  SELECT src AS node FROM edges UNION SELECT dst FROM edges
), cc(node, component) USING KEY (node) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT u.dst, min(c.component) FROM cc c JOIN und u ON u.src = c.node
  GROUP BY u.dst
  HAVING min(c.component) < (SELECT r.component FROM recurring.cc r WHERE r.node = u.dst)
)
SELECT node AS account, component FROM cc
