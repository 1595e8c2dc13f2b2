WITH places AS (
    SELECT DISTINCT patient_id, lower(trim(state_name, ' ')) AS state_name,
        lower(trim(city, ' ')) AS city
    FROM patient_address
), stays AS (
    SELECT state_name, city, admission_date::DATE AS admitted
    FROM admission JOIN places USING (patient_id)
    WHERE state_name <> '' AND city <> '' AND admission_date IS NOT NULL
)
SELECT state_name, city, report_day,
    count(*) FILTER (report_day - admitted BETWEEN 0 AND 6) AS recent_admissions,
    count(*) FILTER (report_day - admitted BETWEEN 7 AND 13) AS prior_admissions
FROM (SELECT DISTINCT state_name, city, admitted AS report_day FROM stays)
JOIN stays USING (state_name, city)
GROUP BY ALL
HAVING recent_admissions >= 3 AND recent_admissions >= 2 * prior_admissions
