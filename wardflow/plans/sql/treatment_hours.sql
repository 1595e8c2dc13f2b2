SELECT treatment_id, count(*) AS courses, count(*) FILTER (end_date IS NULL) AS open_courses,
    sum(spent)::BIGINT AS total_hours, max(spent) AS max_hours
FROM (
    SELECT DISTINCT *,
        date_diff('hour', start_date, coalesce(end_date, TIMESTAMP '2021-07-01 12:00')) AS spent
    FROM treatment_result
)
WHERE treatment_id IS NOT NULL AND start_date IS NOT NULL
GROUP BY ALL
