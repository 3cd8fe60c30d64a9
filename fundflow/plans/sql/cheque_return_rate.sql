-- Share of incoming cheques returned, per drawer bank.
SELECT OrderBankName AS bank, count(*) AS presented,
       count(*) FILTER (WHERE contains(ChqFinalStat, 'برگشت')) AS returned,
       CAST(count(*) FILTER (WHERE contains(ChqFinalStat, 'برگشت')) AS DOUBLE) / count(*) AS return_rate
FROM cheques WHERE BenefBankCode = 'OWNBZZHQXXX' AND ChqFinalStat IS NOT NULL
GROUP BY OrderBankName
