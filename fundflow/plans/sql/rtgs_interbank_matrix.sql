-- Settlement count and value per day between sending and receiving BICs.
SELECT business_date, trim(OrderOfSwiftCode, ' ') AS order_bic, trim(BeneficiarySwiftCode, ' ') AS benef_bic,
       count(*) AS messages, CAST(sum(Amount) AS DECIMAL(38,0)) AS amount
FROM rtgs_messages GROUP BY 1, 2, 3
