-- Each successful negative transaction with the purchase it reverses (same card, terminal and
-- opposite amount within the previous 24 hours; latest, then greatest sequence).
WITH ok AS (
  SELECT DISTINCT ON (TxnSeq) TxnSeq, business_date, trim(CardNo, ' ') AS pan, TerminalId, Amount, TxnTime
  FROM card_txns WHERE trim(SuccessOrFailure, ' ') = 'S' AND CardNo IS NOT NULL
), r AS (SELECT * FROM ok WHERE Amount < 0),
m AS (
  SELECT r.TxnSeq AS reversal_seq, o.TxnSeq AS o_seq,
         row_number() OVER (PARTITION BY r.TxnSeq ORDER BY o.TxnTime DESC, o.TxnSeq DESC) AS rn
  FROM r JOIN ok o ON o.pan = r.pan AND o.TerminalId = r.TerminalId AND o.Amount = -r.Amount
   AND o.TxnTime BETWEEN r.TxnTime - INTERVAL 24 HOUR AND r.TxnTime
)
SELECT r.TxnSeq AS reversal_seq, r.business_date, m.o_seq AS original_seq
FROM r LEFT JOIN m ON m.reversal_seq = r.TxnSeq AND m.rn = 1
