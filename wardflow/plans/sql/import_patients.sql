WITH typed AS (
    SELECT line_id, batch_id, f,
        try_cast(f[1] AS BIGINT) AS patient_id,
        nullif(f[2], '') AS first_name,
        nullif(f[3], '') AS last_name,
        try_cast(replace(f[4], '/', '-') AS DATE) AS birth_date,
        nullif(f[5], '') AS sex
    FROM (SELECT *, string_split(line_text, ',') AS f FROM import_line)
    WHERE target_table = 'patient'
), lines AS (
    SELECT *, coalesce(len(f) = 5
        AND regexp_full_match(f[1], '[0-9]{0,18}')
        AND (f[4] = '' OR (year(birth_date) > 0 AND length(f[4]) = 10
            AND f[4]
                IN (strftime(birth_date, '%Y-%m-%d'), strftime(birth_date, '%Y/%m/%d')))), false) AS well_formed
    FROM typed
), checked AS (
    SELECT *, CASE
        WHEN NOT well_formed THEN 'malformed'
        WHEN patient_id IS NULL THEN 'null_key'
        WHEN length(rtrim(first_name, ' ')) > 50 OR length(rtrim(last_name, ' ')) > 50
            THEN 'too_long'
        WHEN lower(rtrim(sex, ' ')) NOT IN ('m', 'f') THEN 'bad_sex'
        WHEN date_diff('hour', birth_date::TIMESTAMP, TIMESTAMP '2021-07-01 12:00') // 8766 >= 150
            THEN 'too_old'
    END AS fault
    FROM lines
), judged AS (
    SELECT *, coalesce(fault, CASE
        WHEN patient_id IN (SELECT patient_id FROM patient) THEN 'duplicate_key'
        WHEN line_id > min(line_id) OVER (PARTITION BY fault, patient_id) THEN 'duplicate_key'
        ELSE 'accepted'
    END) AS verdict
    FROM checked
)
SELECT line_id, verdict,
    if(verdict = 'accepted', patient_id, NULL) AS patient_id,
    if(verdict = 'accepted', first_name, NULL) AS first_name,
    if(verdict = 'accepted', last_name, NULL) AS last_name,
    if(verdict = 'accepted', birth_date, NULL) AS birth_date,
    if(verdict = 'accepted', sex, NULL) AS sex
FROM judged
