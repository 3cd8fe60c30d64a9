-- Cleaned account-to-customer lookup.
SELECT trim(ACNO, ' ') AS acno, trim(CUSTNO, ' ') AS custno FROM accounts
