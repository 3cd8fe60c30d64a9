-- Outgoing batched transfers per (business_date, sending account, bank), labelled 'I' as established.
SELECT business_date, 'ach_out' AS flow, 'paya' AS source, 'I' AS direction, party, bank,
       CAST(NULL AS VARCHAR) AS branch, CAST(sum(Amount) AS DECIMAL(30,0)) AS amount
FROM (SELECT business_date, right(trim(SenderAccNo, ' '), 13) AS party, SenderBank AS bank, Amount
      FROM ach_debits) t
WHERE party <> '0900000000017'
GROUP BY business_date, party, bank
