-- uses: scoped_incidents, binned_incidents, clean_incidents
SELECT borough, time_of_day, month, contributing_factor_binned, vehicle_type, count(*) AS collisions,
    count(*) FILTER (severity_level = 'no injury crash') AS no_injury,
    count(*) FILTER (severity_level = 'moderate crash') AS moderate,
    count(*) FILTER (severity_level = 'serious crash') AS serious,
    sum(injured)::BIGINT AS injured, sum(killed)::BIGINT AS killed
FROM clean_incidents
GROUP BY CUBE (borough, time_of_day, month, contributing_factor_binned, vehicle_type)
HAVING count(*) > 0
