SELECT table_name, key_value, count(*) AS occurrences
FROM (
    SELECT 'patient', patient_id FROM patient
    UNION ALL SELECT 'physician', physician_id FROM physician
    UNION ALL SELECT 'care_catalog', entry_id FROM care_catalog
    UNION ALL SELECT 'admission', admission_id FROM admission
    UNION ALL SELECT 'patient_bed', patient_bed_id FROM patient_bed
    UNION ALL SELECT 'treatment_result', treatment_result_id FROM treatment_result
    UNION ALL SELECT 'bed', bed_id FROM bed
    UNION ALL
    SELECT 'patient', try_cast(regexp_extract(line_text, '^([0-9]{1,18}),', 1) AS BIGINT)
    FROM import_line WHERE target_table = 'patient'
    UNION ALL
    SELECT 'address', address_id FROM (SELECT DISTINCT * EXCLUDE (patient_id) FROM patient_address)
) AS held(table_name, key_value)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
