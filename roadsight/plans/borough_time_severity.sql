-- uses: scoped_incidents, binned_incidents, clean_incidents
SELECT borough, time_of_day, severity_level, count(*) AS count
FROM clean_incidents
WHERE borough <> 'other'
GROUP BY borough, time_of_day, severity_level
ORDER BY count DESC, borough, time_of_day, severity_level
