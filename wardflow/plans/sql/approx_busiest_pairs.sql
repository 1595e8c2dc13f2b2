SELECT physician_id, treatment_id, count(DISTINCT treatment_result_id) AS estimated_courses
FROM treatment_result
WHERE physician_id IS NOT NULL AND treatment_id IS NOT NULL
GROUP BY physician_id, treatment_id
QUALIFY estimated_courses >= 0.002 * sum(estimated_courses) OVER ()
