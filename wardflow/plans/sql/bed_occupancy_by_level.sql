WITH used AS (
    SELECT * FROM patient_bed JOIN bed USING (bed_id)
    WHERE care_level IS NOT NULL AND start_date IS NOT NULL
), calendar AS (
    SELECT care_level, beds, unnest(generate_series(
        (SELECT min(start_date)::DATE FROM used), DATE '2021-07-01', INTERVAL 1 DAY
    )) + INTERVAL 12 HOUR AS noon
    FROM (SELECT care_level, count(*) AS beds FROM bed WHERE care_level IS NOT NULL GROUP BY ALL)
)
SELECT c.care_level, noon::DATE AS census_day, beds, count(DISTINCT bed_id) AS occupied_beds,
    occupied_beds / beds AS occupancy
FROM calendar c
LEFT JOIN used u ON u.care_level = c.care_level AND start_date <= noon
    AND coalesce(end_date, TIMESTAMP 'infinity') > noon
GROUP BY c.care_level, noon, beds
