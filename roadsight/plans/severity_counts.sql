-- uses: scoped_incidents, binned_incidents, clean_incidents
SELECT severity_level, count(*) AS count
FROM clean_incidents
GROUP BY severity_level
ORDER BY count DESC, severity_level NULLS LAST
