-- uses: scoped_incidents, binned_incidents, clean_incidents
SELECT time_of_day, vehicle_type, severity_level, count(*) AS count
FROM clean_incidents
GROUP BY time_of_day, vehicle_type, severity_level
ORDER BY count DESC, time_of_day NULLS LAST, vehicle_type NULLS LAST, severity_level NULLS LAST
