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
), changed AS (
    SELECT patient_id, end_date
    FROM assignments
    WHERE updated AND patient_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY patient_bed_id DESC) = 1
), stays AS (
    SELECT a.*, c.patient_id IS NOT NULL AND (
        SELECT count(s.end_date) > 0 FROM assignments s JOIN changed USING (patient_id)
    ) AS rewritten, c.end_date
    FROM admission a LEFT JOIN changed c ON a.patient_id = c.patient_id
), afterwards AS (
    SELECT * REPLACE (if(rewritten, end_date, discharge_date) AS discharge_date) FROM stays
)
SELECT admission_id, patient_id, discharge_date, discharge_type, rewritten, coalesce(
    date_diff('day', admission_date, coalesce(discharge_date, TIMESTAMP '2021-07-16')), 0
)::INT AS length_of_stay
FROM afterwards
