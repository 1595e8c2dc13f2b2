WITH steps AS (
    SELECT *, lag(treatment_id) OVER in_time AS from_treatment_id,
        lag(course_result) OVER in_time AS result_before
    FROM (SELECT DISTINCT * FROM treatment_result)
    WHERE patient_id IS NOT NULL AND treatment_id IS NOT NULL AND start_date IS NOT NULL
    WINDOW in_time AS (PARTITION BY patient_id ORDER BY start_date, treatment_result_id)
)
SELECT from_treatment_id, treatment_id AS to_treatment_id, count(*) AS switches,
    count(DISTINCT patient_id) AS patients,
    count(*) FILTER (lower(rtrim(course_result, ' ')) = 'effective') AS effective_switches
FROM steps
WHERE lower(rtrim(result_before, ' ')) = 'ineffective' AND from_treatment_id <> treatment_id
GROUP BY ALL
