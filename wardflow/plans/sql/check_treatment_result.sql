SELECT 'treatment_result' AS table_name, 'course_result' AS column_name,
    concat(treatment_result_id) AS row_key, course_result AS bad_value
FROM treatment_result
WHERE lower(rtrim(course_result, ' ')) NOT IN ('effective', 'ineffective')
