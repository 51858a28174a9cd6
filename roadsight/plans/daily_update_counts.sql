SELECT date_trunc('day', received_at) AS window_start, change_kind, count(*) AS updates
FROM (SELECT DISTINCT update_id, change_kind, received_at FROM crash_updates) AS u
GROUP BY 1, 2
ORDER BY 1, 2
