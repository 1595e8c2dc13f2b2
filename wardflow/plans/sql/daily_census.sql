WITH stays AS (
    SELECT admission_date::DATE AS began, discharge_date::DATE AS ended, discharge_type
    FROM admission
    WHERE admission_date IS NOT NULL
        AND (discharge_date IS NULL OR discharge_date >= admission_date)
), calendar AS (
    SELECT unnest(generate_series(min(began), DATE '2021-07-01', INTERVAL 1 DAY))::DATE
        AS census_day
    FROM stays
)
SELECT census_day,
    count(*) FILTER (began = census_day) AS admitted,
    count(*) FILTER (ended = census_day) AS discharged,
    count(*) FILTER (ended = census_day AND lower(rtrim(discharge_type, ' ')) = 'dead') AS deaths,
    count(*) FILTER (ended IS NULL OR ended > census_day) AS in_hospital
FROM calendar JOIN stays ON began <= census_day
GROUP BY ALL
