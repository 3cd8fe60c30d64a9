-- One row per distinct transaction sequence number, all columns as stored.
SELECT DISTINCT ON (TxnSeq) * FROM card_txns
