-- uses: scoped_incidents, binned_incidents, clean_incidents
SELECT vehicle_type, severity_level, count(*) AS count
FROM clean_incidents
GROUP BY vehicle_type, severity_level
ORDER BY count DESC, vehicle_type NULLS LAST, severity_level NULLS LAST
