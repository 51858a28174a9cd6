-- uses: scoped_incidents, binned_incidents, clean_incidents
SELECT *, CAST(count(*) OVER () AS DOUBLE) / count(*) OVER (PARTITION BY level_index) AS weight
FROM (SELECT *, CASE WHEN severity_level = 'no injury crash' THEN 0 ELSE 1 END AS level_index FROM clean_incidents) AS l
