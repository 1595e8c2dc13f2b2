WITH stays AS (
    SELECT date_trunc('month', admission_date)::DATE AS month_start,
        CASE lower(rtrim(admission_type, ' '))
            WHEN 'regular' THEN 'regular' WHEN 'emergency' THEN 'emergency' ELSE 'unknown'
        END AS admission_type,
        date_diff('day', admission_date, discharge_date)::INT AS nights
    FROM admission
    WHERE discharge_date >= admission_date
)
SELECT month_start, admission_type, count(*) AS stays, avg(nights) AS mean_days,
    list(nights ORDER BY nights)[(count(*) + 1) // 2] AS median_days,
    list(nights ORDER BY nights)[(9 * count(*) + 9) // 10] AS p90_days,
    max(nights) AS max_days
FROM stays
GROUP BY month_start, admission_type
