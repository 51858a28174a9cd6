-- uses: scoped_incidents, binned_incidents, clean_incidents
SELECT vehicle_type, count(*) AS crashes,
    count(*) FILTER (WHERE severity_level <> 'no injury crash') AS injury_crashes,
    count(*) FILTER (WHERE severity_level <> 'no injury crash') / count(*) AS injury_share,
    avg(injured) AS mean_injured
FROM clean_incidents
GROUP BY vehicle_type
ORDER BY vehicle_type
