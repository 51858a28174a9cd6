-- uses: scoped_incidents, binned_incidents
SELECT contributing_factor_binned, count(*) AS count
FROM binned_incidents
GROUP BY contributing_factor_binned
ORDER BY count DESC, contributing_factor_binned NULLS LAST
