SELECT admission_id, discharge_date, TIMESTAMP '2021-07-01 12:00' AS as_of
FROM admission
WHERE discharge_date > as_of
