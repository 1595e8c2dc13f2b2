WITH typed AS (
    SELECT line_id, batch_id, f,
        try_cast(f[1] AS BIGINT) AS patient_id,
        try_cast(f[2] AS BIGINT) AS symptom_id,
        try_cast(replace(f[3], '/', '-') AS DATE) AS start_date,
        try_cast(replace(f[4], '/', '-') AS DATE) AS end_date
    FROM (SELECT *, string_split(line_text, ',') AS f FROM import_line)
    WHERE target_table = 'patient_symptom'
), lines AS (
    SELECT *, coalesce(len(f) = 4
        AND regexp_full_match(f[1], '[0-9]{0,18}')
        AND regexp_full_match(f[2], '[0-9]{0,18}')
        AND (f[3] = '' OR (year(start_date) > 0 AND length(f[3]) = 10
            AND f[3] IN (strftime(start_date, '%Y-%m-%d'), strftime(start_date, '%Y/%m/%d'))))
        AND (f[4] = '' OR (year(end_date) > 0 AND length(f[4]) = 10
            AND f[4] IN (strftime(end_date, '%Y-%m-%d'), strftime(end_date, '%Y/%m/%d')))), false)
                AS well_formed
    FROM typed
), episodes AS (
    SELECT * FROM lines
    WHERE well_formed AND patient_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY patient_id, symptom_id ORDER BY line_id) = 1
)
SELECT entry_id AS symptom_id, entry_name AS symptom_name, count(line_id) AS patients,
    count(line_id) FILTER (end_date IS NULL) AS ongoing,
    avg(end_date - start_date) FILTER (end_date >= start_date) AS mean_days
FROM care_catalog LEFT JOIN episodes e ON entry_id = e.symptom_id
WHERE entry_kind = 'symptom'
GROUP BY entry_id, entry_name
