WITH states AS (
    SELECT DISTINCT patient_id, lower(trim(state_name, ' ')) AS state_name FROM patient_address
), spread AS (
    SELECT *, date_trunc('day', admission_date) - to_days(unnest(range(7))) AS window_start
    FROM admission JOIN states USING (patient_id)
    WHERE state_name <> '' AND admission_date IS NOT NULL
)
SELECT state_name, window_start, count(*) AS admissions,
    count(*) FILTER (lower(rtrim(admission_type, ' ')) = 'emergency') AS emergencies
FROM spread
GROUP BY ALL
