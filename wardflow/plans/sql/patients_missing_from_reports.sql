WITH ids AS (
    SELECT patient_id AS id FROM patient
    UNION SELECT patient_id FROM patient_address
    UNION SELECT patient_id FROM admission
), flagged AS (
    SELECT id AS patient_id,
        EXISTS (SELECT 1 FROM patient t WHERE t.patient_id = id) AS registered,
        EXISTS (SELECT 1 FROM patient_address t WHERE t.patient_id = id) AS has_address,
        EXISTS (SELECT 1 FROM admission t WHERE t.patient_id = id) AS has_admission
    FROM ids
    WHERE id IS NOT NULL
)
SELECT * FROM flagged WHERE NOT (registered AND has_address AND has_admission)
