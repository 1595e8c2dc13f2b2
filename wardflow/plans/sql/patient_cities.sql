SELECT patient_id, city, state_name FROM patient_address
