SELECT a.admission_id, a.patient_id, b.admission_id AS next_admission_id,
    date_diff('day', a.discharge_date, b.admission_date)::INT AS gap_days,
    coalesce(gap_days <= 30, false) AS readmitted
FROM admission a
LEFT JOIN admission b ON b.patient_id = a.patient_id AND b.admission_id <> a.admission_id
    AND b.admission_date > a.discharge_date
WHERE a.patient_id IS NOT NULL AND a.discharge_date IS NOT NULL
    AND lower(rtrim(a.discharge_type, ' ')) = 'recover'
QUALIFY row_number() OVER (
    PARTITION BY a.admission_id ORDER BY b.admission_date, b.admission_id
) = 1
