-- uses: clean_incidents_all_years
SELECT year, borough, severity_level, count(*) AS count
FROM clean_incidents_all_years
WHERE borough <> 'other'
GROUP BY year, borough, severity_level
ORDER BY year, count DESC, borough, severity_level
