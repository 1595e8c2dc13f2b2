WITH stays AS (
    SELECT patient_id, date_trunc('week', admission_date)::DATE AS week_start,
        admission_date = min(admission_date) OVER (PARTITION BY patient_id) AS is_first
    FROM admission
    WHERE admission_date IS NOT NULL
), weeks AS (
    SELECT zip_code, week_start, count(*) AS admissions, count(DISTINCT patient_id) AS patients,
        count(DISTINCT patient_id) FILTER (is_first) AS new_patients
    FROM stays JOIN (SELECT DISTINCT patient_id, zip_code FROM patient_address) USING (patient_id)
    WHERE zip_code IS NOT NULL
    GROUP BY ALL
)
SELECT *, (sum(new_patients) OVER (PARTITION BY zip_code ORDER BY week_start))::BIGINT
    AS cumulative_patients
FROM weeks
