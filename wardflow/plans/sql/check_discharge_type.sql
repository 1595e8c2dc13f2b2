SELECT 'admission' AS table_name, 'discharge_type' AS column_name,
    concat(admission_id) AS row_key, discharge_type AS bad_value
FROM admission
WHERE lower(rtrim(discharge_type, ' ')) NOT IN ('recover', 'dead', 'null')
