SELECT treatment_result_id, patient_id, last_name, entry_name AS treatment_name, start_date
FROM (SELECT DISTINCT * FROM treatment_result)
LEFT JOIN patient USING (patient_id)
LEFT JOIN care_catalog ON entry_id = treatment_id AND entry_kind = 'treatment'
WHERE physician_id = 1 AND end_date IS NULL
