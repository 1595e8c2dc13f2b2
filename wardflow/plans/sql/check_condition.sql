SELECT 'medical_history' AS table_name, 'current_condition' AS column_name,
    concat(medical_condition_id, '|', patient_id) AS row_key, current_condition AS bad_value
FROM medical_history
WHERE lower(rtrim(current_condition, ' ')) NOT IN ('cured', 'continue', 'null')
