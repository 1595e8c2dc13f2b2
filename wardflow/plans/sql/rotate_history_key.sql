SELECT medical_condition_id, patient_id, start_date, end_date,
    left(current_condition, (
        SELECT max(n) FROM range(251) AS sizes(n) WHERE strlen(left(current_condition, n)) <= 250
    )) AS decrypted_condition,
    false AS old_key_reads
FROM medical_history
