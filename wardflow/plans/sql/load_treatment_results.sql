SELECT treatment_result_id, CASE
    WHEN physician_id IS NULL OR treatment_id IS NULL OR patient_id IS NULL THEN 'null_reference'
    WHEN physician_id NOT IN (SELECT physician_id FROM physician) THEN 'unknown_physician'
    WHEN treatment_id NOT IN (SELECT entry_id FROM care_catalog WHERE entry_kind = 'treatment')
        THEN 'unknown_treatment'
    WHEN patient_id NOT IN (SELECT patient_id FROM patient) THEN 'unknown_patient'
    WHEN lower(rtrim(course_result, ' ')) NOT IN ('effective', 'ineffective') THEN 'bad_result'
    ELSE 'accepted'
END AS verdict, copies
FROM (SELECT *, count(*) AS copies FROM treatment_result GROUP BY ALL)
