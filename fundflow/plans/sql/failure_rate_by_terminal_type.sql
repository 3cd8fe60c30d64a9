-- Failure rate per trimmed terminal type and day; a NULL status counts as a failure.
SELECT business_date, trim(TerminalTypeCode, ' ') AS term, count(*) AS rows,
       count(*) FILTER (WHERE trim(SuccessOrFailure, ' ') IS DISTINCT FROM 'S') AS failures,
       CAST(count(*) FILTER (WHERE trim(SuccessOrFailure, ' ') IS DISTINCT FROM 'S') AS DOUBLE) / count(*) AS rate
FROM card_txns GROUP BY business_date, trim(TerminalTypeCode, ' ')
