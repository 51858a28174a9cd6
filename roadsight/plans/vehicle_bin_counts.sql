-- uses: scoped_incidents, binned_incidents
SELECT vehicle_type, count(*) AS count
FROM binned_incidents
GROUP BY vehicle_type
ORDER BY count DESC, vehicle_type NULLS LAST
