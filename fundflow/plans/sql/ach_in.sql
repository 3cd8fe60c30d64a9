-- Incoming batched transfers per (business_date, receiving account, sending bank).
SELECT business_date, 'ach_in' AS flow, 'paya' AS source, 'I' AS direction, party, bank,
       CAST(NULL AS VARCHAR) AS branch, CAST(sum(Amount) AS DECIMAL(30,0)) AS amount
FROM (SELECT business_date, right(trim(RecAccNo, ' '), 13) AS party, SenderBank AS bank, Amount
      FROM ach_credits) t
WHERE party <> '0900000000017'
GROUP BY business_date, party, bank
