-- One row per trimmed tracking number with its first and last day, days seen and latest status.
WITH r AS (
  SELECT trim(OrderTrackNo, ' ') AS track_no, business_date, ChqFinalStat, Amount,
         row_number() OVER (PARTITION BY trim(OrderTrackNo, ' ')
                            ORDER BY business_date DESC, ChqFinalStat DESC NULLS LAST, Amount DESC NULLS LAST) AS rn
  FROM cheques
), a AS (
  SELECT trim(OrderTrackNo, ' ') AS track_no, min(business_date) AS first_day, max(business_date) AS last_day,
         count(DISTINCT business_date) AS days_seen
  FROM cheques GROUP BY 1
)
SELECT a.track_no, a.first_day, a.last_day, a.days_seen, r.ChqFinalStat AS status, r.Amount AS amount
FROM a JOIN r ON r.track_no = a.track_no AND r.rn = 1
