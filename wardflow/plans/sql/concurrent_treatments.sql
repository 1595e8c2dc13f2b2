WITH used AS (
    SELECT * REPLACE (coalesce(end_date, TIMESTAMP '2021-07-01 12:00') AS end_date)
    FROM treatment_result
    WHERE start_date IS NOT NULL
)
SELECT a.treatment_id, b.treatment_id AS other_treatment_id,
    count(DISTINCT a.patient_id) AS patients,
    min(greatest(a.start_date, b.start_date)) AS first_overlap_at
FROM used a JOIN used b ON a.patient_id = b.patient_id AND a.treatment_id < b.treatment_id
WHERE greatest(a.start_date, b.start_date) < least(a.end_date, b.end_date)
GROUP BY ALL
