-- uses: scoped_incidents, binned_incidents, clean_incidents
SELECT contributing_factor_binned AS first_factor_group, g.factor_group AS second_factor_group, severity_level, count(*) AS count
FROM clean_incidents
JOIN (SELECT DISTINCT collision_id, contributing_factor_vehicle_2 FROM crashes) USING (collision_id)
LEFT JOIN factor_groups AS g ON g.factor = contributing_factor_vehicle_2
GROUP BY ALL
