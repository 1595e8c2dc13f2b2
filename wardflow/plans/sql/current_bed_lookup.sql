WITH stays AS (
    SELECT admission_id, a.patient_id, count(patient_bed_id) AS open_assignments,
        CASE open_assignments WHEN 0 THEN 'none' WHEN 1 THEN 'found' ELSE 'ambiguous' END
            AS lookup_status,
        if(open_assignments = 1, max(s.bed_id), NULL) AS bed_id
    FROM admission a LEFT JOIN patient_bed s ON s.patient_id = a.patient_id AND s.end_date IS NULL
    WHERE discharge_date IS NULL
    GROUP BY admission_id, a.patient_id
)
SELECT stays.*, care_level FROM stays LEFT JOIN bed USING (bed_id)
