SELECT (SELECT max(admission_id) FROM admission)
        + row_number() OVER (ORDER BY a.admission_id) AS admission_id,
    a.admission_id AS old_admission_id, a.* EXCLUDE (admission_id)
FROM admission a JOIN patient p ON a.patient_id = p.patient_id
WHERE coalesce(date_diff('hour', birth_date::TIMESTAMP, TIMESTAMP '2021-07-01 12:00') // 8766
    >= 12, true)
    AND coalesce(lower(rtrim(admission_type, ' ')) IN ('regular', 'emergency'), true)
    AND coalesce(lower(rtrim(discharge_type, ' ')) IN ('recover', 'dead', 'null'), true)
