SELECT admission_id, (
    SELECT date_diff('hour', birth_date::TIMESTAMP, TIMESTAMP '2021-07-01 12:00') // 8766
    FROM patient p WHERE p.patient_id = a.patient_id
)::INT AS age, coalesce(
    date_diff('day', admission_date, coalesce(discharge_date, TIMESTAMP '2021-07-01 12:00')), 0
)::INT AS length_of_stay
FROM admission a
