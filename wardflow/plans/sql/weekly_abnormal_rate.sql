WITH results AS (
    SELECT DISTINCT *, lower(rtrim(exam_result, ' ')) AS finding,
        if(finding = 'abnormal', lower(rtrim(exam_severity, ' ')), NULL) AS grade
    FROM patient_examination
)
SELECT entry_type AS exam_type, date_trunc('week', exam_date)::DATE AS week_start,
    count(*) AS tests, count(*) FILTER (finding = 'abnormal') AS abnormal,
    count(*) FILTER (grade = 'mild') AS mild, count(*) FILTER (grade = 'moderate') AS moderate,
    count(*) FILTER (grade = 'severe') AS severe, abnormal / tests AS abnormal_rate
FROM results JOIN care_catalog ON entry_id = examination_id AND entry_kind = 'examination'
WHERE exam_date IS NOT NULL AND entry_type IS NOT NULL AND finding IN ('normal', 'abnormal')
GROUP BY exam_type, week_start
