SELECT * FROM patient p
WHERE EXISTS (
    SELECT 1 FROM patient_bed s WHERE s.patient_id = p.patient_id AND end_date IS NOT NULL
)
