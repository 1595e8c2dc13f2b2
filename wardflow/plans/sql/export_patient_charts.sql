WITH records AS (
    SELECT patient_id, 'address' AS kind, NULL AS entry_id FROM (SELECT DISTINCT * FROM patient_address)
    UNION ALL SELECT patient_id, 'admission', NULL FROM (SELECT DISTINCT * FROM admission)
    UNION ALL SELECT patient_id, 'assignment', NULL FROM (SELECT DISTINCT * FROM patient_bed)
    UNION ALL SELECT patient_id, 'examination', examination_id
        FROM (SELECT DISTINCT * FROM patient_examination)
    UNION ALL SELECT patient_id, 'condition', medical_condition_id
        FROM (SELECT DISTINCT * FROM medical_history)
    UNION ALL SELECT patient_id, 'treatment', treatment_id
        FROM (SELECT DISTINCT * FROM treatment_result)
)
SELECT patient_id, last_name, birth_date, greatest((count(kind) + 99) // 100, 1) AS documents,
    count(*) FILTER (kind = 'address') AS addresses,
    count(*) FILTER (kind = 'admission') AS admissions,
    count(*) FILTER (kind = 'assignment') AS assignments,
    count(*) FILTER (kind = 'examination') AS examinations,
    count(*) FILTER (kind = 'condition') AS history_rows,
    count(*) FILTER (kind = 'treatment') AS courses,
    coalesce(string_agg(DISTINCT entry_name, '|' ORDER BY entry_name), '') AS entry_names
FROM patient
LEFT JOIN records USING (patient_id)
LEFT JOIN care_catalog ON care_catalog.entry_id = records.entry_id AND entry_kind = kind
GROUP BY patient_id, last_name, birth_date
