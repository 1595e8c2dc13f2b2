WITH RECURSIVE homes AS (
    SELECT DISTINCT patient_id, address_id
    FROM patient_address
    WHERE patient_id IS NOT NULL AND address_id IS NOT NULL
), neighbours AS (
    SELECT DISTINCT a.address_id, b.address_id AS other_id
    FROM homes a JOIN homes b USING (patient_id)
), reach AS (
    SELECT address_id, min(patient_id) AS resident FROM homes GROUP BY ALL
    UNION
    SELECT other_id, resident FROM reach JOIN neighbours USING (address_id)
), labelled AS (
    SELECT patient_id, address_id, min(resident) AS cluster_id
    FROM homes JOIN reach USING (address_id)
    GROUP BY ALL
)
SELECT DISTINCT patient_id, cluster_id,
    count(DISTINCT patient_id) OVER (PARTITION BY cluster_id) AS cluster_patients,
    count(DISTINCT address_id) OVER (PARTITION BY cluster_id) AS cluster_addresses
FROM labelled
