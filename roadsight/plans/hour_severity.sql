-- uses: scoped_incidents, binned_incidents, clean_incidents
SELECT crash_hour, severity_level, count(*) AS count
FROM clean_incidents
GROUP BY crash_hour, severity_level
ORDER BY count DESC, crash_hour NULLS LAST, severity_level NULLS LAST
