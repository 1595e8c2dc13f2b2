WITH cohort AS (
    SELECT patient_id, bool_or(lower(rtrim(discharge_type, ' ')) = 'dead') AS died
    FROM admission
    WHERE patient_id IS NOT NULL AND lower(rtrim(discharge_type, ' ')) IN ('recover', 'dead')
    GROUP BY ALL
), counted AS (
    SELECT medical_condition_id, entry_name AS description, count(DISTINCT patient_id) AS patients,
        count(DISTINCT patient_id) FILTER (died) AS deaths
    FROM medical_history
    JOIN cohort USING (patient_id)
    JOIN care_catalog ON entry_id = medical_condition_id AND entry_kind = 'condition'
    GROUP BY ALL
)
SELECT *, deaths / patients AS death_rate, (deaths / patients) / (
    nullif((SELECT count(*) FROM cohort WHERE died) - deaths, 0)
    / ((SELECT count(*) FROM cohort) - patients)
) AS relative_risk
FROM counted
