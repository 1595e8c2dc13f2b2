SELECT admission_id, patient_id,
    (date_diff('hour', birth_date::TIMESTAMP, TIMESTAMP '2021-07-01 12:00') // 8766)::SMALLINT
        AS age
FROM admission JOIN patient USING (patient_id)
WHERE age < 12
