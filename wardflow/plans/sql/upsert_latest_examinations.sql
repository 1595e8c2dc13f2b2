WITH typed AS (
    SELECT line_id, batch_id, f,
        try_cast(f[1] AS BIGINT) AS examination_id,
        try_cast(f[2] AS BIGINT) AS patient_id,
        try_cast(replace(f[3], '/', '-') AS DATE) AS exam_date,
        nullif(f[4], '') AS exam_result,
        nullif(f[5], '') AS exam_severity
    FROM (SELECT *, string_split(line_text, ',') AS f FROM import_line)
    WHERE target_table = 'patient_examination'
), lines AS (
    SELECT *, coalesce(len(f) = 5
        AND regexp_full_match(f[1], '[0-9]{0,18}')
        AND regexp_full_match(f[2], '[0-9]{0,18}')
        AND (f[3] = '' OR (year(exam_date) > 0 AND length(f[3]) = 10
            AND f[3] IN (strftime(exam_date, '%Y-%m-%d'), strftime(exam_date, '%Y/%m/%d')))), false)
                AS well_formed
    FROM typed
), candidates AS (
    SELECT *, NULL::BIGINT AS line_id FROM patient_examination
    UNION ALL
    SELECT examination_id, patient_id, exam_date::TIMESTAMP, exam_result, exam_severity, line_id
    FROM lines WHERE well_formed
)
SELECT * FROM candidates
WHERE examination_id IS NOT NULL AND patient_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY examination_id, patient_id
    ORDER BY exam_date DESC NULLS LAST, line_id DESC NULLS LAST, exam_result DESC NULLS LAST,
        exam_severity DESC NULLS LAST
) = 1
