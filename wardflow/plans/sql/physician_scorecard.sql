WITH rated AS (
    SELECT physician_id, lower(rtrim(course_result, ' ')) = 'effective' AS worked,
        avg(worked::INT) OVER (PARTITION BY treatment_id) AS rate
    FROM (SELECT DISTINCT * FROM treatment_result)
    WHERE treatment_id IS NOT NULL
        AND lower(rtrim(course_result, ' ')) IN ('effective', 'ineffective')
)
SELECT physician_id, count(rate) AS rated_courses, count(*) FILTER (worked) AS effective_courses,
    coalesce(sum(rate), 0) AS expected_effective,
    effective_courses / nullif(expected_effective, 0) AS observed_to_expected
FROM physician LEFT JOIN rated USING (physician_id)
GROUP BY physician_id
