WITH judged AS (
    SELECT a.*, CASE
        WHEN a.patient_id IS NULL THEN 'null_reference'
        WHEN p.patient_id IS NULL THEN 'unknown_patient'
        WHEN lower(rtrim(admission_type, ' ')) NOT IN ('regular', 'emergency')
            THEN 'bad_admission_type'
        WHEN lower(rtrim(discharge_type, ' ')) NOT IN ('recover', 'dead', 'null')
            THEN 'bad_discharge_type'
        WHEN date_diff('hour', birth_date::TIMESTAMP, TIMESTAMP '2021-07-01 12:00') // 8766 < 12
            THEN 'too_young'
    END AS fault
    FROM admission a LEFT JOIN patient p ON p.patient_id = a.patient_id
)
SELECT * EXCLUDE (fault) REPLACE (CASE
    WHEN fault IS NOT NULL THEN frequency_record
    WHEN admission_date IS NOT NULL THEN row_number() OVER (
        PARTITION BY patient_id ORDER BY admission_date NULLS LAST, admission_id
    ) - 1
END::INT AS frequency_record)
FROM judged
