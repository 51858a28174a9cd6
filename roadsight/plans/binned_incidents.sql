-- uses: scoped_incidents
SELECT
    s.collision_id, s.crash_date, s.crash_time,
    COALESCE(s.borough, 'other') AS borough,
    s.injured, s.killed, s.factor, s.vehicle,
    g.factor_group AS contributing_factor_binned,
    COALESCE((SELECT r.vehicle_group FROM vehicle_rules AS r
              WHERE contains(lower(s.vehicle), lower(r.pattern))
              ORDER BY r.rule_order LIMIT 1), 'other') AS vehicle_type,
    CAST(month(s.crash_date) AS INTEGER) AS month,
    h.crash_hour,
    CASE WHEN h.crash_hour BETWEEN 6 AND 11 THEN 'morning'
         WHEN h.crash_hour BETWEEN 12 AND 17 THEN 'afternoon'
         WHEN h.crash_hour BETWEEN 18 AND 23 THEN 'evening'
         ELSE 'midnight' END AS time_of_day
FROM scoped_incidents AS s
LEFT JOIN factor_groups AS g ON g.factor = s.factor
CROSS JOIN LATERAL (
    SELECT CASE WHEN regexp_full_match(s.crash_time, '([01]?[0-9]|2[0-3]):([0-5]?[0-9])(:[0-5]?[0-9])?')
                THEN CAST(split_part(s.crash_time, ':', 1) AS INTEGER) END AS crash_hour
) AS h
