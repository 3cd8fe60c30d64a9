-- A cleaned, typed copy of the switch log.
SELECT TxnSeq, business_date, TxnTime AS txn_time, trim(CardNo, ' ') AS pan, left(trim(CardNo, ' '), 6) AS bin,
       CASE WHEN left(trim(DestPan, ' '), 6) <> '' THEN left(trim(DestPan, ' '), 6) END AS dest_bin,
       left(trim(ProcessCode, ' '), 2) AS proc, trim(TerminalTypeCode, ' ') AS term,
       trim(LocalOrShetab, ' ') AS net, trim(SuccessOrFailure, ' ') = 'S' AS ok,
       right('0000' || trim(Branch, ' '), 4) AS branch, AcquireBankCode AS acquirer, Amount AS amount
FROM card_txns
