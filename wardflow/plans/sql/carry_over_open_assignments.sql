SELECT (SELECT max(patient_bed_id) FROM patient_bed)
        + row_number() OVER (ORDER BY bed_id, patient_id, start_date NULLS FIRST) AS patient_bed_id,
    bed_id, patient_id, start_date, end_date
FROM patient_bed JOIN bed USING (bed_id) JOIN patient USING (patient_id)
WHERE end_date IS NULL
