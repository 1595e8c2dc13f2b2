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
), checked AS (
    SELECT *, CASE
        WHEN NOT well_formed THEN 'malformed'
        WHEN patient_id IS NULL OR symptom_id IS NULL THEN 'null_key'
        WHEN patient_id NOT IN (SELECT patient_id FROM patient) THEN 'unknown_patient'
        WHEN symptom_id NOT IN (SELECT entry_id FROM care_catalog WHERE entry_kind = 'symptom')
            THEN 'unknown_symptom'
    END AS fault
    FROM lines
), judged AS (
    SELECT *, coalesce(fault, if(
        line_id = min(line_id) OVER (PARTITION BY fault, patient_id, symptom_id),
        'accepted', 'duplicate_key'
    )) AS verdict
    FROM checked
)
SELECT line_id, verdict,
    if(verdict = 'accepted', patient_id, NULL) AS patient_id,
    if(verdict = 'accepted', symptom_id, NULL) AS symptom_id,
    if(verdict = 'accepted', start_date, NULL) AS start_date,
    if(verdict = 'accepted', end_date, NULL) AS end_date
FROM judged
