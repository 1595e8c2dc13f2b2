WITH used AS (
    SELECT * REPLACE (coalesce(end_date, TIMESTAMP '2021-07-01 12:00') AS end_date)
    FROM patient_bed
    WHERE start_date IS NOT NULL
)
SELECT a.patient_bed_id, b.patient_bed_id AS other_patient_bed_id, a.bed_id,
    greatest(a.start_date, b.start_date) AS overlap_start,
    least(a.end_date, b.end_date) AS overlap_end
FROM used a JOIN used b ON a.bed_id = b.bed_id AND a.patient_bed_id < b.patient_bed_id
WHERE a.patient_id <> b.patient_id AND overlap_start < overlap_end
