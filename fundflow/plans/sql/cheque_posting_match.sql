-- Cheques against postings per day and trimmed tracking number.
WITH c AS (
  SELECT business_date, trim(OrderTrackNo, ' ') AS track, count(*) AS cheque_rows,
         CAST(sum(Amount) AS DECIMAL(30,0)) AS cheque_amount
  FROM cheques GROUP BY 1, 2
), p AS (
  SELECT business_date, trim(OptionInfo1, ' ') AS track, count(*) AS posting_rows,
         CAST(sum(TranAtmX) AS DECIMAL(30,0)) AS posted_amount
  FROM cheque_postings GROUP BY 1, 2
)
SELECT coalesce(c.business_date, p.business_date) AS business_date, coalesce(c.track, p.track) AS track,
       coalesce(c.cheque_rows, 0) AS cheque_rows, c.cheque_amount,
       coalesce(p.posting_rows, 0) AS posting_rows, p.posted_amount,
       CASE WHEN c.cheque_rows IS NULL THEN 'orphan' WHEN p.posting_rows IS NULL THEN 'unposted'
            WHEN p.posted_amount = c.cheque_amount THEN 'matched' ELSE 'mismatch' END AS status
FROM c FULL OUTER JOIN p ON c.business_date = p.business_date AND c.track = p.track
