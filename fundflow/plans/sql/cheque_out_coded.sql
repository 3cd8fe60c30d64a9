-- Posted amounts of cleared coded cheques paid to other banks, per debited account, payee bank and branch.
WITH base AS (
  SELECT c.*, trim(p.Acc, ' ') AS acc, p.TranAtmX
  FROM cheques c
  LEFT JOIN cheque_postings p
    ON p.business_date = c.business_date AND trim(p.OptionInfo1, ' ') = trim(c.OrderTrackNo, ' ')
  WHERE c.BenefBankCode <> 'OWNBZZHQXXX' AND contains(c.ChqFinalStat, 'تا')
    AND contains(c.ChqType, 'رمز')
    AND NOT (contains(c.BenefName, 'بانک') OR contains(c.BenefName, 'بانك')
             OR contains(c.BenefName, 'خزانه') OR contains(c.BenefName, 'مبادلات'))
    AND c.OrderBankBranch <> '201'
), joined AS (
  SELECT b.* FROM base b LEFT JOIN accounts a ON trim(a.ACNO, ' ') = b.acc
)
SELECT business_date, 'cheque_out_coded' AS flow, 'chakavak_rz' AS source, 'O' AS direction,
       coalesce(acc, BenefMeliCode) AS party, BenefBankCode AS bank,
       right('0000' || OrderBankBranch, 4) AS branch, CAST(sum(TranAtmX) AS DECIMAL(30,0)) AS amount
FROM joined
GROUP BY business_date, coalesce(acc, BenefMeliCode), BenefBankCode, right('0000' || OrderBankBranch, 4)
