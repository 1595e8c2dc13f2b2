WITH events(patient_id, event_time, event_kind, source_id) AS (
    SELECT patient_id, admission_date, 'admitted', admission_id FROM admission
    UNION SELECT patient_id, discharge_date, 'discharged', admission_id FROM admission
    UNION SELECT patient_id, start_date, 'bed_taken', patient_bed_id FROM patient_bed
    UNION SELECT patient_id, end_date, 'bed_released', patient_bed_id FROM patient_bed
    UNION SELECT patient_id, exam_date, 'examined', examination_id FROM patient_examination
    UNION SELECT patient_id, start_date, 'treated', treatment_result_id FROM treatment_result
)
SELECT patient_id, row_number() OVER in_time AS event_number, event_time, event_kind, source_id,
    (epoch_us(event_time) - epoch_us(lag(event_time) OVER in_time)) / 3.6e9 AS hours_since_previous
FROM events
WHERE patient_id IS NOT NULL AND event_time IS NOT NULL
WINDOW in_time AS (PARTITION BY patient_id ORDER BY event_time, event_kind, source_id NULLS LAST)
