SELECT DISTINCT patient_id, NULL::VARCHAR AS first_name, 'Unregistered' AS last_name,
    NULL::DATE AS birth_date, NULL::VARCHAR AS sex
FROM admission ANTI JOIN patient USING (patient_id)
WHERE patient_id IS NOT NULL
