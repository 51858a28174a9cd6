-- uses: scoped_incidents, binned_incidents, clean_incidents
SELECT borough, count(*) AS crashes,
    count(*) FILTER (WHERE severity_level <> 'no injury crash') AS injury_crashes,
    sum(injured) AS injured, sum(killed) AS killed,
    count(*) FILTER (WHERE severity_level <> 'no injury crash') / count(*) AS injury_share
FROM clean_incidents
GROUP BY borough
ORDER BY borough
