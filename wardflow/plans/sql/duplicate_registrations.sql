-- Names are compared as lists of code points, because the built-in edit distance counts bytes.
WITH people AS (
    SELECT patient_id, birth_date, lower(trim(first_name, ' ')) AS given,
        lower(trim(last_name, ' ')) AS surname
    FROM patient
    WHERE given <> '' AND surname <> ''
), pairs AS (
    SELECT p.patient_id, q.patient_id AS other_patient_id,
        string_split(if(p.given = q.given, p.surname, p.given), '') AS a,
        string_split(if(p.given = q.given, q.surname, q.given), '') AS b
    FROM people p JOIN people q ON p.birth_date = q.birth_date AND p.patient_id < q.patient_id
    WHERE p.given = q.given OR p.surname = q.surname
)
SELECT DISTINCT patient_id, other_patient_id, (a <> b)::INT AS edits
FROM (SELECT *, unnest(range(greatest(len(a), len(b)))) AS kept FROM pairs)
WHERE a[1:kept] = b[1:kept]
    AND (a[kept + 2:] = b[kept + 2:] OR a[kept + 1:] = b[kept + 2:] OR a[kept + 2:] = b[kept + 1:])
