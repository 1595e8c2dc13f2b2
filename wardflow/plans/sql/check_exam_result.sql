SELECT 'patient_examination' AS table_name, 'exam_result' AS column_name,
    concat(examination_id, '|', patient_id) AS row_key, exam_result AS bad_value
FROM patient_examination
WHERE lower(rtrim(exam_result, ' ')) NOT IN ('normal', 'abnormal')
