SELECT bed_id FROM bed ANTI JOIN patient_bed USING (bed_id)
