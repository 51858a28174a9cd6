-- uses: scoped_incidents, binned_incidents, clean_incidents
SELECT level_index, count(*) AS class_count, CAST((SELECT count(*) FROM clean_incidents) AS DOUBLE) / count(*) AS weight
FROM (SELECT CASE WHEN severity_level = 'no injury crash' THEN 0 ELSE 1 END AS level_index FROM clean_incidents) AS l
GROUP BY level_index
ORDER BY level_index
