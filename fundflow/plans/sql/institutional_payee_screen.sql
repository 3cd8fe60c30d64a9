-- Cheques whose payee names a bank (either kaf), the treasury or an exchange; first token in that order.
SELECT business_date, trim(OrderTrackNo, ' ') AS track, BenefName AS benef_name,
       CASE WHEN contains(BenefName, 'بانک') THEN 'بانک' WHEN contains(BenefName, 'بانك') THEN 'بانك'
            WHEN contains(BenefName, 'خزانه') THEN 'خزانه' WHEN contains(BenefName, 'مبادلات') THEN 'مبادلات' END AS token
FROM cheques
WHERE contains(BenefName, 'بانک') OR contains(BenefName, 'بانك') OR contains(BenefName, 'خزانه')
   OR contains(BenefName, 'مبادلات')
