WITH usable AS (
    SELECT * FROM patient_address
    WHERE address_id IS NOT NULL
        AND coalesce(length(zip_code::VARCHAR), 5) = 5
        AND coalesce(length(rtrim(street_number, ' ')), 0) <= 100
        AND coalesce(length(rtrim(city, ' ')), 0) <= 50
        AND coalesce(length(rtrim(state_name, ' ')), 0) <= 50
), kept AS (
    SELECT address_id, street_number, city, state_name, zip_code
    FROM usable
    GROUP BY address_id, street_number, city, state_name, zip_code
    QUALIFY row_number() OVER (
        PARTITION BY address_id
        ORDER BY count(*) DESC, street_number NULLS LAST, city NULLS LAST, state_name NULLS LAST,
            zip_code NULLS LAST
    ) = 1
)
SELECT *, (
    SELECT count(DISTINCT patient_id) FROM usable JOIN patient USING (patient_id)
    WHERE usable.address_id = kept.address_id
) AS linked_patients
FROM kept
