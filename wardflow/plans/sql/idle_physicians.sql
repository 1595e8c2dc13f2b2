SELECT * FROM physician p
WHERE NOT EXISTS (SELECT 1 FROM treatment_result c WHERE c.physician_id = p.physician_id)
