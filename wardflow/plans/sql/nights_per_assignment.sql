SELECT patient_bed_id, date_diff('day', start_date, end_date)::INT AS nights FROM patient_bed
