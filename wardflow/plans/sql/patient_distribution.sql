SELECT patient_id, sex,
    (date_diff('hour', birth_date::TIMESTAMP, TIMESTAMP '2021-07-01 12:00') // 8766)::INT AS age,
    city, state_name, zip_code, admission_date
FROM patient
JOIN (SELECT DISTINCT * FROM patient_address) USING (patient_id)
JOIN admission USING (patient_id)
