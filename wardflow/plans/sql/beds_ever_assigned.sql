SELECT DISTINCT bed_id FROM patient_bed WHERE bed_id IS NOT NULL
