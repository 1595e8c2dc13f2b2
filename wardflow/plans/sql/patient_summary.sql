SELECT patient_id,
    (SELECT count(*) FROM admission t WHERE t.patient_id = p.patient_id) AS admissions,
    (SELECT coalesce(sum(
        date_diff('day', admission_date, coalesce(discharge_date, TIMESTAMP '2021-07-01 12:00'))
    ), 0)::BIGINT FROM admission t WHERE t.patient_id = p.patient_id) AS stay_days,
    EXISTS (SELECT 1 FROM admission t WHERE t.patient_id = p.patient_id
        AND lower(rtrim(discharge_type, ' ')) = 'dead') AS died,
    (SELECT max(care_level) FROM patient_bed t JOIN bed USING (bed_id)
        WHERE t.patient_id = p.patient_id) AS top_care_level,
    (SELECT count(DISTINCT medical_condition_id) FROM medical_history t
        WHERE t.patient_id = p.patient_id) AS conditions,
    (SELECT count(DISTINCT examination_id) FROM patient_examination t
        WHERE t.patient_id = p.patient_id
        AND lower(rtrim(exam_result, ' ')) = 'abnormal') AS abnormal_tests,
    (SELECT count(DISTINCT treatment_result_id) FROM treatment_result t
        WHERE t.patient_id = p.patient_id) AS courses,
    (SELECT count(DISTINCT treatment_result_id) FROM treatment_result t
        WHERE t.patient_id = p.patient_id
        AND lower(rtrim(course_result, ' ')) = 'effective') AS effective_courses
FROM patient p
