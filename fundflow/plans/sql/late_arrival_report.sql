-- Rows per source, delivery day and lag in days behind the event day.
WITH e AS (
  SELECT 'card_txns' AS table_name, business_date, strftime(CAST(TxnTime AS TIMESTAMPTZ) AT TIME ZONE 'UTC', '%y%m%d') AS ev FROM card_txns
  UNION ALL SELECT 'ach_credits', business_date, left(ltrim(TrackID, ' '), 6) FROM ach_credits
  UNION ALL SELECT 'ach_debits', business_date, trim(TraceId, ' ') FROM ach_debits
  UNION ALL SELECT 'cheques', business_date, Hisdate FROM cheques
)
SELECT table_name, business_date,
       CAST(CASE WHEN regexp_full_match(ev, '[0-9]{6}') AND regexp_full_match(business_date, '[0-9]{6}')
            THEN date_diff('day', try_strptime('20' || ev, '%Y%m%d'), try_strptime('20' || business_date, '%Y%m%d'))
            END AS INTEGER) AS lag_days,
       count(*) AS rows
FROM e GROUP BY 1, 2, 3
