-- uses: scoped_incidents
SELECT vehicle, count(*) AS count
FROM scoped_incidents
GROUP BY vehicle
ORDER BY count DESC, vehicle NULLS LAST
