SELECT medical_condition_id, patient_id, start_date,
    coalesce(end_date, DATE '2021-07-01') AS until_date
FROM medical_history
