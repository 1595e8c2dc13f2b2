WITH used AS (
    SELECT patient_bed_id, bed_id, epoch_us(start_date) AS began,
        epoch_us(coalesce(end_date, TIMESTAMP '2021-07-01 12:00')) AS ended
    FROM patient_bed
    WHERE ended > began
), gaps AS (
    SELECT *, began - max(ended) OVER (
        PARTITION BY bed_id ORDER BY began, patient_bed_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS idle
    FROM used
)
SELECT bed_id, count(began) AS assignments,
    count(began) FILTER (idle IS NULL OR idle > 0) AS busy_periods,
    coalesce(max(ended) - min(began) - sum(greatest(idle, 0)), 0) / 3.6e9 AS busy_hours,
    max(idle) FILTER (idle > 0) / 3.6e9 AS longest_idle_hours
FROM bed LEFT JOIN gaps USING (bed_id)
GROUP BY bed_id
