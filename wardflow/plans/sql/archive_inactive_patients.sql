WITH care AS (
    SELECT patient_id, unnest([admission_date, discharge_date]) AS moment FROM admission
    UNION ALL SELECT patient_id, unnest([start_date, end_date]) FROM patient_bed
    UNION ALL SELECT patient_id, unnest([start_date, end_date]) FROM treatment_result
    UNION ALL SELECT patient_id, exam_date FROM patient_examination
), inactive AS (
    SELECT patient_id, max(moment) AS last_care_at
    FROM care JOIN patient USING (patient_id)
    GROUP BY patient_id
    HAVING count(moment) = count(*) AND max(moment) < TIMESTAMP '2021-01-01'
)
SELECT patient_id, last_care_at,
    (SELECT count(*) FROM admission WHERE patient_id = i.patient_id) AS admissions,
    (SELECT count(*) FROM patient_bed WHERE patient_id = i.patient_id) AS assignments,
    (SELECT count(*) FROM treatment_result WHERE patient_id = i.patient_id) AS courses,
    (SELECT count(*) FROM patient_examination WHERE patient_id = i.patient_id) AS examinations,
    (SELECT count(*) FROM medical_history WHERE patient_id = i.patient_id) AS history_rows,
    (SELECT count(*) FROM patient_address WHERE patient_id = i.patient_id) AS address_links
FROM inactive i
