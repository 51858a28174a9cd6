-- uses: scoped_incidents, binned_incidents, clean_incidents
SELECT contributing_factor_binned, vehicle_type, severity_level, count(*) AS count
FROM clean_incidents
GROUP BY contributing_factor_binned, vehicle_type, severity_level
ORDER BY count DESC, contributing_factor_binned NULLS LAST, vehicle_type NULLS LAST, severity_level NULLS LAST
