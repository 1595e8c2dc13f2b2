WITH used AS (
    SELECT *, coalesce(discharge_date, TIMESTAMP '2021-07-01 12:00') AS ended
    FROM admission
    WHERE patient_id IS NOT NULL AND ended >= admission_date
), marked AS (
    SELECT *, coalesce(admission_date > INTERVAL 24 HOUR + max(ended) OVER (
        PARTITION BY patient_id ORDER BY admission_date, admission_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true) AS opens
    FROM used
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY patient_id ORDER BY admission_date, admission_id)
        AS episode
    FROM marked
)
SELECT patient_id, episode::INT AS episode_number, min(admission_date) AS episode_start,
    max(ended) AS episode_end, count(*) AS stays, bool_or(discharge_date IS NULL) AS still_open
FROM numbered
GROUP BY ALL
