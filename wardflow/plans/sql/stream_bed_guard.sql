SELECT DISTINCT change_id, if(b.bed_id IS NULL, 'rejected', 'accepted') AS verdict,
    if(b.bed_id IS NULL, 'The BedId Is Not Exist!', NULL) AS error_message,
    c.bed_id, patient_id, start_date, end_date
FROM bed_change c LEFT JOIN bed b ON b.bed_id = c.bed_id
WHERE change_kind = 'insert'
