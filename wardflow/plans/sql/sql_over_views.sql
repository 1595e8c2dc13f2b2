SELECT 'patient_distribution' AS view_name, count(*) AS row_count
FROM patient
JOIN (SELECT DISTINCT * FROM patient_address) USING (patient_id)
JOIN admission USING (patient_id)
UNION ALL
SELECT 'unoccupied_beds', count(*)
FROM bed ANTI JOIN (SELECT * FROM patient_bed WHERE end_date IS NULL) USING (bed_id)
UNION ALL
SELECT 'conditions_and_prognosis', count(*)
FROM (SELECT DISTINCT * FROM medical_history)
JOIN patient USING (patient_id)
JOIN admission USING (patient_id)
JOIN care_catalog ON entry_id = medical_condition_id AND entry_kind = 'condition'
UNION ALL
SELECT 'physician_treatment_effect', count(DISTINCT treatment_result_id)
FROM treatment_result
JOIN physician USING (physician_id)
JOIN care_catalog ON entry_id = treatment_id AND entry_kind = 'treatment'
