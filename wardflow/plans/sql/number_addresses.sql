SELECT row_number() OVER (
    ORDER BY street_number NULLS FIRST, city NULLS FIRST, state_name NULLS FIRST,
        zip_code NULLS FIRST
) AS address_id, *
FROM (SELECT DISTINCT street_number, city, state_name, zip_code FROM patient_address)
WHERE coalesce(length(zip_code::VARCHAR), 5) = 5
    AND coalesce(length(rtrim(street_number, ' ')), 0) <= 100
    AND coalesce(length(rtrim(city, ' ')), 0) <= 50
    AND coalesce(length(rtrim(state_name, ' ')), 0) <= 50
