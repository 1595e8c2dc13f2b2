SELECT patient_bed_id, patient_id, bed_id, care_level FROM patient_bed JOIN bed USING (bed_id)
