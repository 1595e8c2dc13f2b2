WITH states AS (
    SELECT patient_bed_id, start_date, end_date, changed_at AS valid_from, statement_id, change_id
    FROM bed_change
    WHERE change_kind = 'update' AND patient_bed_id IN (SELECT patient_bed_id FROM patient_bed)
    UNION
    SELECT patient_bed_id, start_date, end_date, NULL, NULL, NULL FROM patient_bed
), versions AS (
    SELECT *, row_number() OVER applied AS step
    FROM states
    WINDOW applied AS (PARTITION BY patient_bed_id ORDER BY statement_id NULLS FIRST, change_id)
    QUALIFY step = 1 OR start_date IS DISTINCT FROM lag(start_date) OVER applied
        OR end_date IS DISTINCT FROM lag(end_date) OVER applied
)
SELECT patient_bed_id, (row_number() OVER in_turn)::INT AS version_number, start_date, end_date,
    valid_from, lead(valid_from) OVER in_turn AS valid_to,
    lead(step) OVER in_turn IS NULL AS is_current
FROM versions
WINDOW in_turn AS (PARTITION BY patient_bed_id ORDER BY step)
