-- uses: current_clean_incidents
SELECT severity_level, count(*) AS count
FROM current_clean_incidents
GROUP BY severity_level
ORDER BY count DESC, severity_level
