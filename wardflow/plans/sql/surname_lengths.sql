SELECT length(rtrim(last_name, ' '))::INT AS name_length, count(*) AS patients
FROM patient
GROUP BY ALL
