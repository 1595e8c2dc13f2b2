SELECT admission_id, a.patient_id, examination_id, exam_date, exam_result, exam_severity
FROM admission a
LEFT JOIN patient_examination e ON e.patient_id = a.patient_id AND exam_date <= admission_date
QUALIFY row_number() OVER (
    PARTITION BY admission_id
    ORDER BY exam_date DESC, examination_id DESC NULLS LAST, exam_result DESC NULLS LAST,
        exam_severity DESC NULLS LAST
) = 1
