SELECT e.*, entry_name AS exam_name
FROM (SELECT DISTINCT * FROM patient_examination) e
LEFT JOIN care_catalog ON entry_id = examination_id AND entry_kind = 'examination'
WHERE lower(rtrim(exam_result, ' ')) = 'abnormal'
    AND lower(rtrim(exam_severity, ' ')) IN ('moderate', 'severe')
