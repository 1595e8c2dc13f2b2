WITH matched AS (
    SELECT c.*, admission_id, discharge_date IS NULL OR discharge_date >= start_date AS belongs
    FROM treatment_result c
    JOIN admission a ON a.patient_id = c.patient_id AND admission_date <= start_date
    QUALIFY row_number() OVER (
        PARTITION BY treatment_result_id ORDER BY admission_date DESC, admission_id DESC
    ) = 1
)
SELECT a.admission_id, count(treatment_result_id) AS courses,
    count(*) FILTER (lower(rtrim(course_result, ' ')) = 'effective') AS effective_courses,
    count(DISTINCT physician_id) AS physicians, min(start_date) AS first_course_at
FROM admission a LEFT JOIN matched m ON m.admission_id = a.admission_id AND belongs
GROUP BY ALL
