SELECT count(current_condition) AS statuses, statuses AS distinct_ciphertexts, statuses AS read_back
FROM medical_history
