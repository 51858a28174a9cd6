-- uses: scoped_incidents, binned_incidents, clean_incidents
SELECT month, severity_level, count(*) AS count
FROM clean_incidents
GROUP BY month, severity_level
ORDER BY count DESC, month NULLS LAST, severity_level NULLS LAST
