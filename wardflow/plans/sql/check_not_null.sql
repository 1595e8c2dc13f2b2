SELECT * FROM (
    SELECT 'patient_address', 'patient_id', concat(patient_id, '|', address_id)
    FROM patient_address WHERE patient_id IS NULL
    UNION ALL
    SELECT 'patient_address', 'address_id', concat(patient_id, '|', address_id)
    FROM patient_address WHERE address_id IS NULL
    UNION ALL
    SELECT 'admission', 'admission_id', concat(admission_id)
    FROM admission WHERE admission_id IS NULL
    UNION ALL
    SELECT 'admission', 'patient_id', concat(admission_id)
    FROM admission WHERE patient_id IS NULL
    UNION ALL
    SELECT 'patient_bed', 'patient_bed_id', concat(patient_bed_id)
    FROM patient_bed WHERE patient_bed_id IS NULL
    UNION ALL
    SELECT 'patient_bed', 'bed_id', concat(patient_bed_id)
    FROM patient_bed WHERE bed_id IS NULL
    UNION ALL
    SELECT 'patient_bed', 'patient_id', concat(patient_bed_id)
    FROM patient_bed WHERE patient_id IS NULL
    UNION ALL
    SELECT 'patient_examination', 'examination_id', concat(examination_id, '|', patient_id)
    FROM patient_examination WHERE examination_id IS NULL
    UNION ALL
    SELECT 'patient_examination', 'patient_id', concat(examination_id, '|', patient_id)
    FROM patient_examination WHERE patient_id IS NULL
    UNION ALL
    SELECT 'medical_history', 'medical_condition_id', concat(medical_condition_id, '|', patient_id)
    FROM medical_history WHERE medical_condition_id IS NULL
    UNION ALL
    SELECT 'medical_history', 'patient_id', concat(medical_condition_id, '|', patient_id)
    FROM medical_history WHERE patient_id IS NULL
    UNION ALL
    SELECT 'treatment_result', 'treatment_result_id', concat(treatment_result_id)
    FROM treatment_result WHERE treatment_result_id IS NULL
    UNION ALL
    SELECT 'treatment_result', 'physician_id', concat(treatment_result_id)
    FROM treatment_result WHERE physician_id IS NULL
    UNION ALL
    SELECT 'treatment_result', 'treatment_id', concat(treatment_result_id)
    FROM treatment_result WHERE treatment_id IS NULL
    UNION ALL
    SELECT 'treatment_result', 'patient_id', concat(treatment_result_id)
    FROM treatment_result WHERE patient_id IS NULL
) AS faults(table_name, column_name, row_key)
