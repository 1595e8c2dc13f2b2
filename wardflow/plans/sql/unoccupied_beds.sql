SELECT bed_id, care_level
FROM bed LEFT JOIN patient_bed USING (bed_id)
GROUP BY bed_id, care_level
HAVING count(patient_bed_id) = count(end_date)
