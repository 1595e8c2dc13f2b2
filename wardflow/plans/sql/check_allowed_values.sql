SELECT 'patient' AS table_name, 'sex' AS column_name,
    concat(patient_id) AS row_key, sex AS bad_value
FROM patient
WHERE lower(rtrim(sex, ' ')) NOT IN ('m', 'f')
UNION ALL
SELECT 'patient_examination' AS table_name, 'exam_result' AS column_name,
    concat(examination_id, '|', patient_id) AS row_key, exam_result AS bad_value
FROM patient_examination
WHERE lower(rtrim(exam_result, ' ')) NOT IN ('normal', 'abnormal')
UNION ALL
SELECT 'patient_examination' AS table_name, 'exam_severity' AS column_name,
    concat(examination_id, '|', patient_id) AS row_key, exam_severity AS bad_value
FROM patient_examination
WHERE lower(rtrim(exam_severity, ' ')) NOT IN ('mild', 'moderate', 'severe')
UNION ALL
SELECT 'admission' AS table_name, 'admission_type' AS column_name,
    concat(admission_id) AS row_key, admission_type AS bad_value
FROM admission
WHERE lower(rtrim(admission_type, ' ')) NOT IN ('regular', 'emergency')
UNION ALL
SELECT 'admission' AS table_name, 'discharge_type' AS column_name,
    concat(admission_id) AS row_key, discharge_type AS bad_value
FROM admission
WHERE lower(rtrim(discharge_type, ' ')) NOT IN ('recover', 'dead', 'null')
UNION ALL
SELECT 'medical_history' AS table_name, 'current_condition' AS column_name,
    concat(medical_condition_id, '|', patient_id) AS row_key, current_condition AS bad_value
FROM medical_history
WHERE lower(rtrim(current_condition, ' ')) NOT IN ('cured', 'continue', 'null')
UNION ALL
SELECT 'treatment_result' AS table_name, 'course_result' AS column_name,
    concat(treatment_result_id) AS row_key, course_result AS bad_value
FROM treatment_result
WHERE lower(rtrim(course_result, ' ')) NOT IN ('effective', 'ineffective')
