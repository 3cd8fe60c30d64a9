-- The bank's settlement inflow, outflow and running net per day and UTC hour.
WITH m AS (
  SELECT business_date, make_timestamp(CAST(floor(epoch_us(ValueTime) / 3600000000) * 3600000000 AS BIGINT)) AS hour,
         trim(OrderOfSwiftCode, ' ') AS o, trim(BeneficiarySwiftCode, ' ') AS b, Amount
  FROM rtgs_messages
), f AS (
  SELECT business_date, hour,
         CASE WHEN b = 'OWNBZZHQXXX' AND o <> 'OWNBZZHQXXX' THEN Amount END AS in_amt,
         CASE WHEN o = 'OWNBZZHQXXX' AND b <> 'OWNBZZHQXXX' THEN Amount END AS out_amt
  FROM m WHERE (b = 'OWNBZZHQXXX' AND o <> 'OWNBZZHQXXX') OR (o = 'OWNBZZHQXXX' AND b <> 'OWNBZZHQXXX')
), h AS (
  SELECT business_date, hour, CAST(coalesce(sum(in_amt), 0) AS DECIMAL(38,0)) AS inflow,
         CAST(coalesce(sum(out_amt), 0) AS DECIMAL(38,0)) AS outflow
  FROM f GROUP BY 1, 2
)
SELECT business_date, hour, inflow, outflow,
       CAST(sum(inflow - outflow) OVER (PARTITION BY business_date ORDER BY hour
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,0)) AS cum_net
FROM h
