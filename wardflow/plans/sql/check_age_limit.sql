SELECT patient_id, birth_date,
    (date_diff('hour', birth_date::TIMESTAMP, TIMESTAMP '2021-07-01 12:00') // 8766)::INT AS age
FROM patient
WHERE age >= 150
