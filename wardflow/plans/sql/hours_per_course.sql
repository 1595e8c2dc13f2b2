SELECT DISTINCT treatment_result_id, date_diff('hour', start_date, end_date) AS clock_hours
FROM treatment_result
