SELECT CASE lower(rtrim(sex, ' ')) WHEN 'm' THEN 'm' WHEN 'f' THEN 'f' ELSE 'unknown' END AS sex,
    (date_diff('hour', birth_date::TIMESTAMP, TIMESTAMP '2021-07-01 12:00') // 8766 // 10)::INT
        AS decades,
    count(*) AS patients
FROM patient
GROUP BY ALL
