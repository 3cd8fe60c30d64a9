-- Accounts with more than one owner row.
SELECT trim(ACNO, ' ') AS acno, count(*) AS owner_rows, count(DISTINCT trim(CUSTNO, ' ')) AS owners
FROM accounts GROUP BY trim(ACNO, ' ') HAVING count(*) > 1
