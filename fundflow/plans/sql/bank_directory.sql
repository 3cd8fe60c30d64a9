-- Settlement BIC to bank name from the code list.
SELECT trim(ValueCode, ' ') AS bic, Description AS bank_name FROM code_list
WHERE TableName = 'SATNA' AND FieldName = 'BIC_CODE'
