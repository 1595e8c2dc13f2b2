WITH history AS (
    SELECT * REPLACE (left(current_condition, (
        SELECT max(n) FROM range(251) AS sizes(n) WHERE strlen(left(current_condition, n)) <= 250
    )) AS current_condition)
    FROM (SELECT DISTINCT * FROM medical_history)
)
SELECT first_name, last_name, current_condition, entry_name AS description, discharge_type
FROM history
JOIN patient USING (patient_id)
JOIN admission USING (patient_id)
JOIN care_catalog ON entry_id = medical_condition_id AND entry_kind = 'condition'
