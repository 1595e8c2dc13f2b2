WITH stays AS (
    SELECT patient_id, admission_date::DATE AS admitted, discharge_date::DATE AS discharged,
        lower(rtrim(discharge_type, ' ')) = 'dead' AS died,
        floor((date_diff('hour', birth_date::TIMESTAMP, TIMESTAMP '2021-07-01 12:00') // 8766) / 10)
            AS decade,
        unnest(range(date_diff('day', admitted, discharged) + 1))::INT AS day
    FROM admission JOIN patient USING (patient_id)
    WHERE discharge_date >= admission_date AND birth_date IS NOT NULL
        AND lower(rtrim(discharge_type, ' ')) IN ('recover', 'dead')
), days AS (
    SELECT treatment_id, day, decade, died AND admitted + day = discharged AS death,
        EXISTS (FROM medical_history h WHERE h.patient_id = stays.patient_id) AS has_history,
        EXISTS (
            FROM patient_examination e
            WHERE e.patient_id = stays.patient_id AND exam_date::DATE <= admitted + day
                AND lower(rtrim(exam_severity, ' ')) IN ('moderate', 'severe')
        ) AS serious,
        EXISTS (
            FROM study_course c
            WHERE c.patient_id = stays.patient_id AND c.treatment_id = drugs.treatment_id
                AND start_date::DATE BETWEEN admitted AND admitted + day
        ) AS exposed
    FROM (SELECT DISTINCT treatment_id FROM study_course WHERE treatment_id IS NOT NULL) drugs
    LEFT JOIN stays ON true
), strata AS (
    SELECT treatment_id, count(day) FILTER (exposed) AS t1, count(day) FILTER (NOT exposed) AS t0,
        count(*) FILTER (exposed AND death) AS d1, count(*) FILTER (NOT exposed AND death) AS d0,
        nullif(count(day), 0) AS t
    FROM days GROUP BY treatment_id, day, decade, has_history, serious
), pooled AS (
    SELECT treatment_id, sum(t1)::BIGINT AS exposed_days, sum(d1)::BIGINT AS exposed_deaths,
        sum(t0)::BIGINT AS unexposed_days, sum(d0)::BIGINT AS unexposed_deaths,
        sum(d1 * t0 / t) / nullif(sum(d0 * t1 / t), 0) AS rate_ratio,
        exp(1.959963984540054 * sqrt(
            sum((d1 + d0) * t1 * t0 / t / t) / nullif(sum(d1 * t0 / t) * sum(d0 * t1 / t), 0)
        )) AS margin
    FROM strata GROUP BY treatment_id
)
SELECT * EXCLUDE (margin), rate_ratio / margin AS ratio_low, rate_ratio * margin AS ratio_high
FROM pooled
