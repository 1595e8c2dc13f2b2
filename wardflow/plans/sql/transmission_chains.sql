WITH RECURSIVE homes AS (
    SELECT DISTINCT patient_id, address_id
    FROM patient_address
    WHERE patient_id IS NOT NULL AND address_id IS NOT NULL
), cases AS (
    SELECT patient_id, min(admission_date) AS onset
    FROM admission
    WHERE patient_id IS NOT NULL AND admission_date IS NOT NULL
    GROUP BY ALL
), at_home AS (
    SELECT * FROM cases LEFT JOIN homes USING (patient_id)
), sourced AS (
    SELECT a.patient_id, a.onset, b.patient_id AS source_patient_id
    FROM at_home a
    LEFT JOIN at_home b ON b.address_id = a.address_id AND b.onset < a.onset
        AND b.onset >= a.onset - INTERVAL 336 HOUR
    QUALIFY row_number() OVER (
        PARTITION BY a.patient_id ORDER BY b.onset DESC NULLS LAST, b.patient_id
    ) = 1
), chains AS (
    SELECT *, patient_id AS root_patient_id, 0 AS generation
    FROM sourced WHERE source_patient_id IS NULL
    UNION ALL
    SELECT s.*, root_patient_id, generation + 1
    FROM sourced s JOIN chains c ON s.source_patient_id = c.patient_id
)
SELECT * FROM chains
