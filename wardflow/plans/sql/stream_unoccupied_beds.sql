WITH last_update AS (
    SELECT patient_bed_id, start_date, end_date
    FROM bed_change
    WHERE change_kind = 'update'
    QUALIFY row_number() OVER (
        PARTITION BY patient_bed_id ORDER BY statement_id DESC, change_id DESC
    ) = 1
), assignments AS (
    SELECT s.patient_bed_id, s.bed_id, s.patient_id, u.patient_bed_id IS NOT NULL AS updated,
        if(updated, u.start_date, s.start_date) AS start_date,
        if(updated, u.end_date, s.end_date) AS end_date
    FROM patient_bed s LEFT JOIN last_update u ON s.patient_bed_id = u.patient_bed_id
), periods AS (
    SELECT bed_id, end_date, end_date IS NULL AS is_open FROM assignments
    UNION ALL
    SELECT bed_id, end_date, end_date IS NULL FROM bed_change WHERE change_kind = 'insert'
)
SELECT bed_id, care_level, max(end_date) AS last_end_date
FROM bed LEFT JOIN periods USING (bed_id)
GROUP BY ALL
HAVING count(*) FILTER (is_open) = 0
