WITH stay AS (
    SELECT * FROM admission
    QUALIFY row_number() OVER (
        PARTITION BY patient_id ORDER BY admission_date DESC NULLS LAST, admission_id DESC
    ) = 1
), held AS (
    SELECT * FROM patient_bed
    QUALIFY row_number() OVER (
        PARTITION BY patient_id ORDER BY start_date DESC NULLS LAST, patient_bed_id DESC
    ) = 1
)
SELECT patient_id, CASE
    WHEN patient_bed_id IS NULL THEN 'no_bed'
    WHEN admission_id IS NULL THEN 'no_admission'
    WHEN discharge_date IS NOT NULL AND end_date IS NULL THEN 'bed_not_released'
    WHEN discharge_date IS NULL AND end_date IS NOT NULL THEN 'stay_not_closed'
    WHEN discharge_date::DATE <> end_date::DATE THEN 'dates_differ'
END AS mismatch, admission_id, discharge_date, patient_bed_id, end_date
FROM stay FULL JOIN held USING (patient_id)
WHERE patient_id IS NOT NULL AND mismatch IS NOT NULL
