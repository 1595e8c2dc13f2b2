SELECT 'patient' AS table_name, 'sex' AS column_name,
    concat(patient_id) AS row_key, sex AS bad_value
FROM patient
WHERE lower(rtrim(sex, ' ')) NOT IN ('m', 'f')
