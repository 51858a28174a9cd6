-- uses: scoped_incidents, binned_incidents, clean_incidents
SELECT borough, severity_level, count(*) AS count
FROM clean_incidents
WHERE borough <> 'other'
GROUP BY borough, severity_level
ORDER BY count DESC, borough, severity_level
