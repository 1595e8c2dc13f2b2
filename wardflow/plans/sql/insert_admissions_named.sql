WITH fields AS (
    SELECT line_id, field, split_part(field, '=', 1) AS name,
        nullif(substr(field, instr(field, '=') + 1), '') AS given
    FROM (
        SELECT line_id, unnest(string_split(line_text, ',')) AS field
        FROM import_line WHERE target_table = 'admission'
    )
), lines AS (
    SELECT line_id,
        try_cast(max(given) FILTER (name = 'patient_id') AS BIGINT) AS patient_id,
        max(given) FILTER (name = 'admission_date') AS admitted,
        max(given) FILTER (name = 'discharge_date') AS discharged,
        max(given) FILTER (name = 'admission_type') AS admission_type,
        max(given) FILTER (name = 'discharge_type') AS discharge_type,
        try_cast(max(given) FILTER (name = 'frequency_record') AS INT) AS frequency_record
    FROM fields
    GROUP BY line_id
    HAVING count(DISTINCT name) = count(*) AND bool_and(contains(field, '=') AND coalesce(CASE
        WHEN name = 'patient_id' THEN regexp_full_match(given, '[0-9]{1,18}')
        WHEN name = 'frequency_record' THEN regexp_full_match(given, '[0-9]{1,9}')
        WHEN name IN ('admission_date', 'discharge_date') THEN given IS NULL OR (
            regexp_full_match(given, '\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d') AND given >= '0001'
            AND try_cast(replace(given, '/', '-') AS DATE) IS NOT NULL
        )
        ELSE name IN ('admission_type', 'discharge_type')
    END, true))
)
SELECT (SELECT coalesce(max(admission_id), 0) FROM admission)
        + row_number() OVER (ORDER BY line_id) AS admission_id,
    line_id, patient_id,
    try_cast(replace(admitted, '/', '-') AS TIMESTAMP) AS admission_date,
    try_cast(replace(discharged, '/', '-') AS TIMESTAMP) AS discharge_date,
    admission_type, discharge_type, frequency_record
FROM lines JOIN patient USING (patient_id)
WHERE coalesce(date_diff('hour', birth_date::TIMESTAMP, TIMESTAMP '2021-07-01 12:00') // 8766
    >= 12, true)
    AND coalesce(lower(rtrim(admission_type, ' ')) IN ('regular', 'emergency'), true)
    AND coalesce(lower(rtrim(discharge_type, ' ')) IN ('recover', 'dead', 'null'), true)
