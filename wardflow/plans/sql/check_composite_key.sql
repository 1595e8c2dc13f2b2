SELECT 'patient_address' AS table_name, patient_id AS first_id, address_id AS second_id,
    count(*) AS occurrences, count(DISTINCT whole_row) AS versions
FROM patient_address whole_row
WHERE patient_id IS NOT NULL AND address_id IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
UNION ALL
SELECT 'patient_examination' AS table_name, examination_id AS first_id, patient_id AS second_id,
    count(*) AS occurrences, count(DISTINCT whole_row) AS versions
FROM patient_examination whole_row
WHERE examination_id IS NOT NULL AND patient_id IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
UNION ALL
SELECT 'medical_history' AS table_name, medical_condition_id AS first_id, patient_id AS second_id,
    count(*) AS occurrences, count(DISTINCT whole_row) AS versions
FROM medical_history whole_row
WHERE medical_condition_id IS NOT NULL AND patient_id IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
