SELECT *
FROM patient
JOIN (SELECT patient_id, count(*) AS stays FROM admission GROUP BY ALL) USING (patient_id)
WHERE stays >= 5
