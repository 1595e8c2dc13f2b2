SELECT 'patient_examination' AS table_name, 'exam_severity' AS column_name,
    concat(examination_id, '|', patient_id) AS row_key, exam_severity AS bad_value
FROM patient_examination
WHERE lower(rtrim(exam_severity, ' ')) NOT IN ('mild', 'moderate', 'severe')
