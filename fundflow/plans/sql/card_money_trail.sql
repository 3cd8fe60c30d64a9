-- Cards that money from one card can have reached: every transfer that can carry it, then the earliest per card.
WITH RECURSIVE moves AS (
  SELECT DISTINCT TxnSeq AS seq, TxnTime AS moment, trim(CardNo, ' ') AS src, trim(DestPan, ' ') AS dst
  FROM card_txns
  WHERE trim(SuccessOrFailure, ' ') = 'S' AND starts_with(trim(ProcessCode, ' '), '46') AND Amount > 0
), valid AS (
  SELECT * FROM moves WHERE src <> '' AND dst <> '' AND src <> dst AND dst <> '9901000000000001'
), carried(seq, moment, src, dst) AS (
  SELECT seq, moment, src, dst FROM valid WHERE src = '9901000000000001'
  UNION
  SELECT v.seq, v.moment, v.src, v.dst FROM carried c JOIN valid v ON v.src = c.dst AND v.moment > c.moment
)
SELECT dst AS card, moment AS arrived, seq AS txn_seq, src AS from_card
FROM carried QUALIFY row_number() OVER (PARTITION BY dst ORDER BY moment, seq) = 1
