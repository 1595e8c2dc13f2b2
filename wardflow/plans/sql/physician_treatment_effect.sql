SELECT first_name, last_name, specialty, entry_name AS treatment_name, course_result
FROM (SELECT DISTINCT * FROM treatment_result)
JOIN physician USING (physician_id)
JOIN care_catalog ON entry_id = treatment_id AND entry_kind = 'treatment'
