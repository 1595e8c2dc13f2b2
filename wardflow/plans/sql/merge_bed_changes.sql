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
), inserts AS (
    SELECT DISTINCT *,
        coalesce(bed_id IN (SELECT bed_id FROM bed), false) AS known_bed,
        coalesce(patient_id IN (SELECT patient_id FROM patient), false) AS known_patient
    FROM bed_change
    WHERE change_kind = 'insert'
), judged AS (
    SELECT *, CASE
        WHEN NOT bool_and(known_bed) OVER whole THEN 'The BedId Is Not Exist!'
        WHEN NOT bool_and(known_patient) OVER whole THEN 'unknown patient'
    END AS error_message
    FROM inserts
    WINDOW whole AS (PARTITION BY statement_id)
), keyed AS (
    SELECT * EXCLUDE (patient_bed_id), CASE WHEN error_message IS NULL THEN
        (SELECT coalesce(max(patient_bed_id), 0) FROM patient_bed)
        + row_number() OVER (PARTITION BY error_message ORDER BY statement_id, change_id)
    END AS patient_bed_id
    FROM judged
)
SELECT patient_bed_id, bed_id, patient_id, start_date, end_date,
    if(updated, 'updated', 'kept') AS merge_action
FROM assignments
UNION ALL
SELECT patient_bed_id, bed_id, patient_id, start_date, end_date, 'inserted'
FROM keyed
WHERE error_message IS NULL
