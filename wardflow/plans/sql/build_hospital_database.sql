WITH sized_catalog AS (
    SELECT *,
        CASE entry_kind WHEN 'examination' THEN 50 WHEN 'treatment' THEN 100 END AS type_limit,
        CASE entry_kind
            WHEN 'examination' THEN 50 WHEN 'symptom' THEN 50
            WHEN 'condition' THEN 250 WHEN 'treatment' THEN 200
        END AS name_limit
    FROM care_catalog
), valid_patient AS (
    SELECT *, date_diff('hour', birth_date::TIMESTAMP, TIMESTAMP '2021-07-01 12:00') // 8766 AS age
    FROM patient
    WHERE coalesce(length(rtrim(first_name, ' ')), 0) <= 50
        AND coalesce(length(rtrim(last_name, ' ')), 0) <= 50
        AND coalesce(lower(rtrim(sex, ' ')) IN ('m', 'f'), true)
        AND coalesce(age < 150, true)
), valid_physician AS (
    SELECT * FROM physician
    WHERE coalesce(length(rtrim(first_name, ' ')), 0) <= 50
        AND coalesce(length(rtrim(last_name, ' ')), 0) <= 50
        AND coalesce(length(rtrim(specialty, ' ')), 0) <= 50
), valid_bed AS (
    SELECT * FROM bed
), valid_care_catalog AS (
    SELECT * FROM sized_catalog
    WHERE coalesce(length(rtrim(entry_type, ' ')) <= type_limit, true)
        AND coalesce(length(rtrim(entry_name, ' ')) <= name_limit, true)
), valid_patient_address AS (
    SELECT * FROM patient_address JOIN valid_patient USING (patient_id)
    WHERE address_id IS NOT NULL
        AND coalesce(length(rtrim(street_number, ' ')), 0) <= 100
        AND coalesce(length(rtrim(city, ' ')), 0) <= 50
        AND coalesce(length(rtrim(state_name, ' ')), 0) <= 50
        AND coalesce(length(zip_code::VARCHAR), 5) = 5
), valid_admission AS (
    SELECT * FROM admission JOIN valid_patient USING (patient_id)
    WHERE coalesce(age >= 12, true)
        AND coalesce(lower(rtrim(admission_type, ' ')) IN ('regular', 'emergency'), true)
        AND coalesce(lower(rtrim(discharge_type, ' ')) IN ('recover', 'dead', 'null'), true)
), valid_patient_bed AS (
    SELECT * FROM patient_bed JOIN valid_patient USING (patient_id) JOIN valid_bed USING (bed_id)
), valid_patient_examination AS (
    SELECT * FROM patient_examination JOIN valid_patient USING (patient_id)
    JOIN valid_care_catalog ON entry_id = examination_id AND entry_kind = 'examination'
    WHERE coalesce(lower(rtrim(exam_result, ' ')) IN ('normal', 'abnormal'), true)
        AND coalesce(lower(rtrim(exam_severity, ' ')) IN ('mild', 'moderate', 'severe'), true)
), valid_medical_history AS (
    SELECT * FROM medical_history JOIN valid_patient USING (patient_id)
    JOIN valid_care_catalog ON entry_id = medical_condition_id AND entry_kind = 'condition'
    WHERE coalesce(strlen(current_condition), 0) <= 250
        AND coalesce(lower(rtrim(current_condition, ' ')) IN ('cured', 'continue', 'null'), true)
), valid_treatment_result AS (
    SELECT treatment_result_id FROM treatment_result JOIN valid_patient USING (patient_id)
    JOIN valid_physician USING (physician_id)
    JOIN valid_care_catalog ON entry_id = treatment_id AND entry_kind = 'treatment'
    WHERE coalesce(lower(rtrim(course_result, ' ')) IN ('effective', 'ineffective'), true)
), counts(table_name, rows_read, valid, rows_loaded) AS (
    SELECT 'patient', (SELECT count(*) FROM patient), count(*),
        count(DISTINCT (patient_id)) FROM valid_patient
    UNION ALL
    SELECT 'physician', (SELECT count(*) FROM physician), count(*),
        count(DISTINCT (physician_id)) FROM valid_physician
    UNION ALL
    SELECT 'care_catalog', (SELECT count(*) FROM care_catalog), count(*),
        count(DISTINCT (entry_id)) FROM valid_care_catalog
    UNION ALL
    SELECT 'patient_address', (SELECT count(*) FROM patient_address), count(*),
        count(DISTINCT (patient_id, address_id)) FROM valid_patient_address
    UNION ALL
    SELECT 'admission', (SELECT count(*) FROM admission), count(*),
        count(DISTINCT (admission_id)) FROM valid_admission
    UNION ALL
    SELECT 'patient_bed', (SELECT count(*) FROM patient_bed), count(*),
        count(DISTINCT (patient_bed_id)) FROM valid_patient_bed
    UNION ALL
    SELECT 'patient_examination', (SELECT count(*) FROM patient_examination), count(*),
        count(DISTINCT (examination_id, patient_id)) FROM valid_patient_examination
    UNION ALL
    SELECT 'medical_history', (SELECT count(*) FROM medical_history), count(*),
        count(DISTINCT (medical_condition_id, patient_id)) FROM valid_medical_history
    UNION ALL
    SELECT 'treatment_result', (SELECT count(*) FROM treatment_result), count(*),
        count(DISTINCT (treatment_result_id)) FROM valid_treatment_result
    UNION ALL
    SELECT 'bed', (SELECT count(*) FROM bed), count(*),
        count(DISTINCT (bed_id)) FROM valid_bed
)
SELECT table_name, rows_read, rows_read - valid AS rows_rejected,
    valid - rows_loaded AS rows_repeated, rows_loaded
FROM counts
