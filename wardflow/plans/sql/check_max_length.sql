WITH sized_catalog AS (
    SELECT *,
        CASE entry_kind WHEN 'examination' THEN 50 WHEN 'treatment' THEN 100 END AS type_limit,
        CASE entry_kind
            WHEN 'examination' THEN 50 WHEN 'symptom' THEN 50
            WHEN 'condition' THEN 250 WHEN 'treatment' THEN 200
        END AS name_limit
    FROM care_catalog
)
SELECT * REPLACE (actual_length::INT AS actual_length) FROM (
    SELECT 'patient', 'first_name', concat(patient_id),
        length(rtrim(first_name, ' ')), 50 FROM patient
    UNION ALL
    SELECT 'patient', 'last_name', concat(patient_id),
        length(rtrim(last_name, ' ')), 50 FROM patient
    UNION ALL
    SELECT 'patient', 'sex', concat(patient_id),
        length(rtrim(sex, ' ')), 10 FROM patient
    UNION ALL
    SELECT 'patient_address', 'street_number', concat(patient_id, '|', address_id),
        length(rtrim(street_number, ' ')), 100 FROM patient_address
    UNION ALL
    SELECT 'patient_address', 'city', concat(patient_id, '|', address_id),
        length(rtrim(city, ' ')), 50 FROM patient_address
    UNION ALL
    SELECT 'patient_address', 'state_name', concat(patient_id, '|', address_id),
        length(rtrim(state_name, ' ')), 50 FROM patient_address
    UNION ALL
    SELECT 'physician', 'first_name', concat(physician_id),
        length(rtrim(first_name, ' ')), 50 FROM physician
    UNION ALL
    SELECT 'physician', 'last_name', concat(physician_id),
        length(rtrim(last_name, ' ')), 50 FROM physician
    UNION ALL
    SELECT 'physician', 'specialty', concat(physician_id),
        length(rtrim(specialty, ' ')), 50 FROM physician
    UNION ALL
    SELECT 'admission', 'admission_type', concat(admission_id),
        length(rtrim(admission_type, ' ')), 10 FROM admission
    UNION ALL
    SELECT 'admission', 'discharge_type', concat(admission_id),
        length(rtrim(discharge_type, ' ')), 10 FROM admission
    UNION ALL
    SELECT 'patient_examination', 'exam_result', concat(examination_id, '|', patient_id),
        length(rtrim(exam_result, ' ')), 50 FROM patient_examination
    UNION ALL
    SELECT 'patient_examination', 'exam_severity', concat(examination_id, '|', patient_id),
        length(rtrim(exam_severity, ' ')), 50 FROM patient_examination
    UNION ALL
    SELECT 'treatment_result', 'course_result', concat(treatment_result_id),
        length(rtrim(course_result, ' ')), 20 FROM treatment_result
    UNION ALL
    SELECT 'care_catalog', 'entry_type', concat(entry_id),
        length(rtrim(entry_type, ' ')), type_limit FROM sized_catalog
    UNION ALL
    SELECT 'care_catalog', 'entry_name', concat(entry_id),
        length(rtrim(entry_name, ' ')), name_limit FROM sized_catalog
    UNION ALL
    SELECT 'medical_history', 'current_condition', concat(medical_condition_id, '|', patient_id),
        strlen(current_condition), 250 FROM medical_history
) AS sizes(table_name, column_name, row_key, actual_length, max_length)
WHERE actual_length > max_length
