-- uses: scoped_incidents, binned_incidents, clean_incidents
SELECT borough, month, count(*) AS crashes, sum(injured) AS injured, sum(killed) AS killed,
    count(*) FILTER (WHERE severity_level = 'serious crash') AS serious_crashes
FROM clean_incidents
GROUP BY borough, month
ORDER BY borough, month
