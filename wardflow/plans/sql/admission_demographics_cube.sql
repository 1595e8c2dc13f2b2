WITH stays AS (
    SELECT patient_id, discharge_type,
        CASE lower(rtrim(sex, ' ')) WHEN 'm' THEN 'm' WHEN 'f' THEN 'f' ELSE 'unknown' END AS s,
        date_diff('hour', birth_date::TIMESTAMP, TIMESTAMP '2021-07-01 12:00') // 8766 AS age,
        CASE WHEN age < 12 THEN 'under_12' WHEN age < 40 THEN '12_39' WHEN age < 65 THEN '40_64'
            WHEN age >= 65 THEN '65_plus' ELSE 'unknown' END AS b,
        CASE lower(rtrim(admission_type, ' '))
            WHEN 'regular' THEN 'regular' WHEN 'emergency' THEN 'emergency' ELSE 'unknown'
        END AS t
    FROM admission JOIN patient USING (patient_id)
)
SELECT coalesce(s, 'all') AS sex, coalesce(b, 'all') AS age_band,
    coalesce(t, 'all') AS admission_type, count(*) AS admissions,
    count(DISTINCT patient_id) AS patients,
    count(*) FILTER (lower(rtrim(discharge_type, ' ')) = 'dead') AS deaths
FROM stays
GROUP BY CUBE (s, b, t)
HAVING count(*) > 0
