WITH stays AS (
    SELECT lower(rtrim(admission_type, ' ')) AS admission_type,
        date_diff('day', admission_date, coalesce(discharge_date, TIMESTAMP '2021-07-01 12:00'))
            AS nights,
        coalesce(discharge_date IS NOT NULL AND lower(rtrim(discharge_type, ' ')) = 'dead', false)
            AS died
    FROM admission
), steps AS (
    SELECT admission_type, nights::INT AS stay_day,
        (SELECT count(*) FROM stays t
            WHERE t.admission_type = s.admission_type AND t.nights >= s.nights) AS at_risk,
        count(*) FILTER (died) AS deaths, count(*) FILTER (NOT died) AS censored
    FROM stays s
    WHERE admission_type IN ('regular', 'emergency') AND nights >= 0
    GROUP BY admission_type, nights
)
SELECT *, product(1 - deaths / at_risk) OVER (PARTITION BY admission_type ORDER BY stay_day)
    AS survival
FROM steps
