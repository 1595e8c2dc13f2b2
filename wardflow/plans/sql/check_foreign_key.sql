SELECT * FROM (
    SELECT 'patient_address', 'patient_id',
        concat(patient_id, '|', address_id), patient_id
    FROM patient_address
    WHERE patient_id NOT IN (SELECT patient_id FROM patient)
    UNION ALL
    SELECT 'admission', 'patient_id',
        concat(admission_id), patient_id
    FROM admission
    WHERE patient_id NOT IN (SELECT patient_id FROM patient)
    UNION ALL
    SELECT 'patient_bed', 'bed_id',
        concat(patient_bed_id), bed_id
    FROM patient_bed
    WHERE bed_id NOT IN (SELECT bed_id FROM bed)
    UNION ALL
    SELECT 'patient_bed', 'patient_id',
        concat(patient_bed_id), patient_id
    FROM patient_bed
    WHERE patient_id NOT IN (SELECT patient_id FROM patient)
    UNION ALL
    SELECT 'patient_examination', 'examination_id',
        concat(examination_id, '|', patient_id), examination_id
    FROM patient_examination
    WHERE examination_id NOT IN (SELECT entry_id FROM care_catalog WHERE entry_kind = 'examination')
    UNION ALL
    SELECT 'patient_examination', 'patient_id',
        concat(examination_id, '|', patient_id), patient_id
    FROM patient_examination
    WHERE patient_id NOT IN (SELECT patient_id FROM patient)
    UNION ALL
    SELECT 'medical_history', 'medical_condition_id',
        concat(medical_condition_id, '|', patient_id), medical_condition_id
    FROM medical_history
    WHERE medical_condition_id NOT
        IN (SELECT entry_id FROM care_catalog WHERE entry_kind = 'condition')
    UNION ALL
    SELECT 'medical_history', 'patient_id',
        concat(medical_condition_id, '|', patient_id), patient_id
    FROM medical_history
    WHERE patient_id NOT IN (SELECT patient_id FROM patient)
    UNION ALL
    SELECT 'treatment_result', 'physician_id',
        concat(treatment_result_id), physician_id
    FROM treatment_result
    WHERE physician_id NOT IN (SELECT physician_id FROM physician)
    UNION ALL
    SELECT 'treatment_result', 'treatment_id',
        concat(treatment_result_id), treatment_id
    FROM treatment_result
    WHERE treatment_id NOT IN (SELECT entry_id FROM care_catalog WHERE entry_kind = 'treatment')
    UNION ALL
    SELECT 'treatment_result', 'patient_id',
        concat(treatment_result_id), patient_id
    FROM treatment_result
    WHERE patient_id NOT IN (SELECT patient_id FROM patient)
) AS faults(table_name, column_name, row_key, missing_id)
WHERE missing_id IS NOT NULL
