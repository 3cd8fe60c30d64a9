-- First and last active day and number of active days per party.
SELECT party, min(business_date) AS first_day, max(business_date) AS last_day,
       count(DISTINCT business_date) AS active_days
FROM ledger_corrected WHERE party IS NOT NULL
GROUP BY party
