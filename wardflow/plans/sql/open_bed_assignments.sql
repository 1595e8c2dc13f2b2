SELECT * FROM patient_bed WHERE end_date IS NULL
