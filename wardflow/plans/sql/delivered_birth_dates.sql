SELECT line_id, string_split(line_text, ',')[4] AS written, CASE
    WHEN regexp_full_match(written, '\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d') AND written >= '0001'
    THEN try_cast(replace(written, '/', '-') AS DATE)
END AS birth_date
FROM import_line
WHERE target_table = 'patient'
