SELECT admission_id, patient_id, min(exam_date) AS first_severe_at,
    count(DISTINCT (examination_id, exam_date)) AS severe_tests
FROM admission JOIN patient_examination USING (patient_id)
WHERE lower(rtrim(exam_severity, ' ')) = 'severe'
    AND exam_date BETWEEN admission_date AND admission_date + INTERVAL 48 HOUR
GROUP BY ALL
