SELECT row_number() OVER (ORDER BY s.patient_bed_id) AS patient_bed_id,
    s.patient_bed_id AS old_patient_bed_id, bed_id, patient_id, start_date, end_date
FROM patient_bed s
WHERE bed_id IN (SELECT bed_id FROM bed) AND patient_id IN (SELECT patient_id FROM patient)
