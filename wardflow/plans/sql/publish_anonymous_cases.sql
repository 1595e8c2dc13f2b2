WITH homes AS (
    SELECT patient_id, lower(trim(state_name, ' ')) AS state, lower(trim(city, ' ')) AS town
    FROM patient_address
    WHERE state <> '' AND town <> ''
    QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY state, town) = 1
), cases AS (
    SELECT patient_id, date_trunc('month', admission_date)::DATE AS admission_month, state, town,
        CASE WHEN upper(rtrim(sex, ' ')) IN ('M', 'F') THEN upper(rtrim(sex, ' ')) END AS gender,
        date_diff('hour', birth_date::TIMESTAMP, TIMESTAMP '2021-07-01 12:00') // 8766 AS age,
        CASE WHEN age >= 0 THEN least(age // 10 * 10, 90) END AS band,
        coalesce(lower(rtrim(discharge_type, ' ')) = 'dead', false) AS died
    FROM admission JOIN patient USING (patient_id) LEFT JOIN homes USING (patient_id)
    WHERE admission_date IS NOT NULL
), with_city AS (
    SELECT *, CASE WHEN count(DISTINCT patient_id) OVER (
        PARTITION BY admission_month, gender, band, state, town) >= 5 THEN 0 END AS level
    FROM cases
), with_state AS (
    SELECT * REPLACE (coalesce(level, CASE WHEN count(DISTINCT patient_id) OVER (
        PARTITION BY level, admission_month, gender, band, state) >= 5 THEN 1 END) AS level)
    FROM with_city
), with_person AS (
    SELECT * REPLACE (coalesce(level, CASE WHEN count(DISTINCT patient_id) OVER (
        PARTITION BY level, admission_month, gender, band) >= 5 THEN 2 END) AS level)
    FROM with_state
), with_month AS (
    SELECT * REPLACE (coalesce(level, CASE WHEN count(DISTINCT patient_id) OVER (
        PARTITION BY level, admission_month) >= 5 THEN 3 END) AS level)
    FROM with_person
)
SELECT level, admission_month, if(level < 3, gender, NULL) AS sex,
    if(level < 3, band, NULL) AS age_band, if(level < 2, state, NULL) AS state_name,
    if(level < 1, town, NULL) AS city, died
FROM with_month
WHERE level IS NOT NULL
