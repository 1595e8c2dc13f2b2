SELECT row_number() OVER (
    ORDER BY start_date NULLS FIRST, physician_id, treatment_id, patient_id, end_date NULLS FIRST,
        course_result NULLS FIRST
) AS treatment_result_id, physician_id, treatment_id, patient_id, start_date, end_date,
    course_result
FROM (SELECT DISTINCT * FROM treatment_result)
JOIN physician USING (physician_id)
JOIN patient USING (patient_id)
JOIN care_catalog ON entry_id = treatment_id AND entry_kind = 'treatment'
WHERE coalesce(lower(rtrim(course_result, ' ')) IN ('effective', 'ineffective'), true)
