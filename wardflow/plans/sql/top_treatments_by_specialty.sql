WITH totals AS (
    SELECT lower(rtrim(p.specialty, ' ')) AS specialty, treatment_id, entry_name AS treatment_name,
        count(*) AS courses,
        count(*) FILTER (lower(rtrim(course_result, ' ')) = 'effective') AS effective_courses
    FROM (SELECT DISTINCT * FROM treatment_result)
    JOIN physician p USING (physician_id)
    JOIN care_catalog ON entry_id = treatment_id AND entry_kind = 'treatment'
    WHERE p.specialty IS NOT NULL
        AND lower(rtrim(course_result, ' ')) IN ('effective', 'ineffective')
    GROUP BY ALL
)
SELECT specialty, (row_number() OVER (
        PARTITION BY specialty ORDER BY effective_courses DESC, courses, treatment_id
    ))::INT AS place,
    treatment_id, treatment_name, courses, effective_courses,
    effective_courses / courses AS effective_rate
FROM totals
QUALIFY place <= 5
