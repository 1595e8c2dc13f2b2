WITH updates AS (
    SELECT c.statement_id, c.patient_bed_id, s.patient_id, c.end_date
    FROM bed_change c JOIN patient_bed s USING (patient_bed_id)
    WHERE change_kind = 'update'
    QUALIFY row_number() OVER (
        PARTITION BY statement_id, patient_bed_id ORDER BY change_id DESC
    ) = 1
), changed AS (
    SELECT statement_id, patient_id, end_date
    FROM updates
    WHERE patient_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY statement_id, patient_id ORDER BY patient_bed_id DESC
    ) = 1
), afterwards AS (
    SELECT c.statement_id, if(u.statement_id IS NULL, s.end_date, u.end_date) AS end_date
    FROM changed c
    JOIN patient_bed s ON s.patient_id = c.patient_id
    LEFT JOIN updates u ON u.patient_bed_id = s.patient_bed_id AND u.statement_id <= c.statement_id
    QUALIFY row_number() OVER (
        PARTITION BY c.statement_id, s.patient_bed_id ORDER BY u.statement_id DESC
    ) = 1
), firing AS (
    SELECT DISTINCT statement_id FROM afterwards WHERE end_date IS NOT NULL
)
SELECT statement_id,
    (SELECT count(*) FROM updates u WHERE u.statement_id = s.statement_id) AS updated_assignments,
    (SELECT count(*) FROM changed c WHERE c.statement_id = s.statement_id) AS changed_patients,
    statement_id IN (SELECT statement_id FROM firing) AS fired,
    (
        SELECT count(*)
        FROM changed c JOIN firing USING (statement_id) JOIN admission USING (patient_id)
        WHERE c.statement_id = s.statement_id
    ) AS rewritten_admissions
FROM (SELECT DISTINCT statement_id FROM bed_change WHERE change_kind = 'update') s
