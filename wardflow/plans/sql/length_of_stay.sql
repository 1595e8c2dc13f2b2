SELECT admission_id, patient_id, discharge_date IS NULL AS still_open, coalesce(
    date_diff('day', admission_date, coalesce(discharge_date, TIMESTAMP '2021-07-01 12:00')), 0
)::INT AS length_of_stay
FROM admission
