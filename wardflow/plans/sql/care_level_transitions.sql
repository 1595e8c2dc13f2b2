WITH steps AS (
    SELECT patient_id, start_date, care_level AS to_level,
        lag(care_level) OVER in_time AS from_level, lag(end_date) OVER in_time AS released
    FROM patient_bed JOIN bed USING (bed_id)
    WHERE patient_id IS NOT NULL AND start_date IS NOT NULL AND care_level IS NOT NULL
    WINDOW in_time AS (PARTITION BY patient_id ORDER BY start_date, patient_bed_id)
)
SELECT from_level, to_level, count(*) AS moves, count(DISTINCT patient_id) AS patients,
    count(*) / sum(count(*)) OVER (PARTITION BY from_level) AS share
FROM steps
WHERE start_date BETWEEN released - INTERVAL 24 HOUR AND released + INTERVAL 24 HOUR
GROUP BY from_level, to_level
