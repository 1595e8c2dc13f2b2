SELECT care_level, count(*) AS free_beds
FROM bed ANTI JOIN (SELECT * FROM patient_bed WHERE end_date IS NULL) USING (bed_id)
GROUP BY ALL
