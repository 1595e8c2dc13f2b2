SELECT date_trunc('hour', changed_at) AS hour_start, count(*) AS changes,
    count(*) FILTER (change_kind = 'insert') AS inserts,
    count(*) FILTER (change_kind = 'update') AS updates,
    count(end_date) FILTER (change_kind = 'update') AS releases,
    count(*) FILTER (received_at > changed_at + INTERVAL 10 MINUTE) AS late_changes
FROM (SELECT DISTINCT * FROM bed_change)
GROUP BY ALL
