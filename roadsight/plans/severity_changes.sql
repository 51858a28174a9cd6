-- uses: clean_incidents, current_clean_incidents
SELECT coalesce(b.severity_level, 'absent') AS before, coalesce(a.severity_level, 'absent') AS after, count(*) AS reports
FROM clean_incidents AS b FULL OUTER JOIN current_clean_incidents AS a ON a.collision_id = b.collision_id
GROUP BY 1, 2
ORDER BY 1, 2
