SELECT 'admission' AS table_name, 'admission_type' AS column_name,
    concat(admission_id) AS row_key, admission_type AS bad_value
FROM admission
WHERE lower(rtrim(admission_type, ' ')) NOT IN ('regular', 'emergency')
