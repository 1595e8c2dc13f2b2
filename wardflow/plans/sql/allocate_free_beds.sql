WITH held AS (
    SELECT * FROM patient_bed WHERE end_date IS NULL
), waiting AS (
    SELECT patient_id, min(admission_date) AS since,
        count(*) FILTER (lower(rtrim(admission_type, ' ')) = 'emergency') > 0 AS emergency
    FROM admission ANTI JOIN held USING (patient_id)
    WHERE discharge_date IS NULL AND patient_id IS NOT NULL
    GROUP BY patient_id
), queue AS (
    SELECT *, row_number() OVER (ORDER BY emergency DESC, since NULLS LAST, patient_id)
        AS queue_position
    FROM waiting
), free AS (
    SELECT *, row_number() OVER (ORDER BY care_level DESC NULLS LAST, bed_id) AS queue_position
    FROM bed ANTI JOIN held USING (bed_id)
)
SELECT patient_id, queue_position, emergency, bed_id, care_level
FROM queue LEFT JOIN free USING (queue_position)
