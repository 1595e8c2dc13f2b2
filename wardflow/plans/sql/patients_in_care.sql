SELECT patient_id FROM admission WHERE discharge_date IS NULL AND patient_id IS NOT NULL
UNION
SELECT patient_id FROM patient_bed WHERE end_date IS NULL AND patient_id IS NOT NULL
