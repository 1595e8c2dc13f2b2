SELECT nullif(lower(trim(state_name, ' ')), '') AS state_name,
    CASE lower(rtrim(sex, ' ')) WHEN 'm' THEN 'm' WHEN 'f' THEN 'f' ELSE 'unknown' END AS sex,
    care_level, count(DISTINCT patient_bed_id) AS assignments
FROM patient
JOIN patient_address USING (patient_id)
JOIN patient_bed USING (patient_id)
JOIN bed USING (bed_id)
GROUP BY ALL
