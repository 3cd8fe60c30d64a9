-- Distinct cheque posting rows.
SELECT DISTINCT * FROM cheque_postings
