-- uses: scoped_incidents, binned_incidents, clean_incidents
SELECT time_of_day, severity_level, count(*) AS count
FROM clean_incidents
GROUP BY time_of_day, severity_level
ORDER BY count DESC, time_of_day NULLS LAST, severity_level NULLS LAST
