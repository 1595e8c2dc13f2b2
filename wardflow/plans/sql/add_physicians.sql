SELECT *, NULL::BIGINT AS line_id FROM physician
UNION ALL
SELECT (SELECT coalesce(max(physician_id), 0) FROM physician)
    + row_number() OVER (ORDER BY line_id),
    left(nullif(f[1], ''), 50), left(nullif(f[2], ''), 50), left(nullif(f[3], ''), 50), line_id
FROM (SELECT *, string_split(line_text, ',') AS f FROM import_line)
WHERE target_table = 'physician' AND len(f) = 3
