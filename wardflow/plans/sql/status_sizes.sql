WITH sized AS (
    SELECT strlen(current_condition) AS given_bytes, (
        SELECT max(size)
        FROM (SELECT strlen(left(current_condition, n)) AS size FROM range(251) AS kept(n))
        WHERE size <= 250
    )::INT AS stored_bytes
    FROM medical_history
    WHERE current_condition IS NOT NULL
)
SELECT stored_bytes, stored_bytes < given_bytes AS is_cut, count(*) AS entries
FROM sized
GROUP BY ALL
