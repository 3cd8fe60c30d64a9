-- Cleared ordinary cheques paid to other banks, per debited account, grouped as established
-- (drawer bank and padded payee branch, then the branch blanked, so keys may repeat).
WITH base AS (
  SELECT DISTINCT c.*, trim(p.Acc, ' ') AS acc
  FROM cheques c
  LEFT JOIN cheque_postings p
    ON p.business_date = c.business_date AND trim(p.OptionInfo1, ' ') = trim(c.OrderTrackNo, ' ')
  WHERE c.BenefBankCode <> 'OWNBZZHQXXX' AND contains(c.ChqFinalStat, 'تا')
    AND NOT contains(c.ChqType, 'رمز')
    AND NOT (contains(c.BenefName, 'بانک') OR contains(c.BenefName, 'بانك')
             OR contains(c.BenefName, 'خزانه') OR contains(c.BenefName, 'مبادلات'))
    AND c.OrderBankBranch <> '201'
), joined AS (
  SELECT b.* FROM base b LEFT JOIN accounts a ON trim(a.ACNO, ' ') = b.acc
)
SELECT business_date, 'cheque_out_plain' AS flow, 'chakavak_non' AS source, 'O' AS direction,
       coalesce(acc, BenefMeliCode) AS party, OrderBankName AS bank, CAST(NULL AS VARCHAR) AS branch,
       CAST(sum(Amount) AS DECIMAL(30,0)) AS amount
FROM joined
GROUP BY business_date, coalesce(acc, BenefMeliCode), OrderBankName, right('0000' || BenefBrCode, 4)
