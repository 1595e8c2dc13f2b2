WITH RECURSIVE pairs AS (
    SELECT DISTINCT patient_id, medical_condition_id AS id
    FROM medical_history
    WHERE patient_id IS NOT NULL AND medical_condition_id IS NOT NULL
), subsets AS (
    SELECT patient_id, [id] AS ids FROM pairs
    UNION ALL
    SELECT s.patient_id, list_append(ids, id)
    FROM subsets s JOIN pairs p ON p.patient_id = s.patient_id AND id > ids[-1]
), marked AS (
    SELECT ids, EXISTS (
        SELECT 1 FROM admission a
        WHERE a.patient_id = s.patient_id AND lower(rtrim(discharge_type, ' ')) = 'dead'
    ) AS died, (SELECT count(DISTINCT patient_id) FROM pairs) AS population
    FROM subsets s
    WHERE len(ids) > 1
)
SELECT array_to_string(ids, ',') AS condition_ids, len(ids)::INT AS set_size, count(*) AS patients,
    count(*) / population AS support, count(*) FILTER (died) AS deaths
FROM marked
GROUP BY ids, population
HAVING patients >= 3 AND patients * 500 >= population
