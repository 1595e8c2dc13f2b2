WITH marked AS (
    SELECT *, coalesce(start_date > INTERVAL 48 HOUR + lag(start_date) OVER (
        PARTITION BY patient_id ORDER BY start_date
    ), true) AS opens
    FROM (SELECT DISTINCT * FROM treatment_result)
    WHERE patient_id IS NOT NULL AND start_date IS NOT NULL
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY patient_id ORDER BY start_date) AS burst
    FROM marked
)
SELECT patient_id, min(start_date) AS session_start, max(start_date) AS last_start,
    count(*) AS courses
FROM numbered
GROUP BY patient_id, burst
