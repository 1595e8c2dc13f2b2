SELECT address_id, zip_code, length(zip_code::VARCHAR)::INT AS printed_length,
    count(*) AS link_rows
FROM patient_address
WHERE zip_code NOT BETWEEN 10000 AND 99999 AND zip_code NOT BETWEEN -9999 AND -1000
GROUP BY ALL
