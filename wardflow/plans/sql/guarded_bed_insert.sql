WITH inserts AS (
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
SELECT change_id, statement_id, error_message, patient_bed_id, bed_id, patient_id, start_date,
    end_date
FROM keyed
