WITH deaths AS (
    SELECT patient_id, min(discharge_date) AS died_at
    FROM admission
    WHERE lower(rtrim(discharge_type, ' ')) = 'dead'
    GROUP BY ALL
), counted AS (
    SELECT patient_id, died_at,
        (SELECT count(*) FROM admission t
            WHERE t.patient_id = d.patient_id AND admission_date > died_at) AS later_admissions,
        (SELECT count(*) FROM patient_bed t
            WHERE t.patient_id = d.patient_id AND start_date > died_at) AS later_beds,
        (SELECT count(*) FROM (SELECT DISTINCT * FROM patient_examination) t
            WHERE t.patient_id = d.patient_id AND exam_date > died_at) AS later_exams,
        (SELECT count(DISTINCT treatment_result_id) FROM treatment_result t
            WHERE t.patient_id = d.patient_id AND start_date > died_at) AS later_courses
    FROM deaths d
)
SELECT * FROM counted WHERE later_admissions + later_beds + later_exams + later_courses > 0
