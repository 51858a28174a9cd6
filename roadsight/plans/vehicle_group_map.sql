-- uses: scoped_incidents
SELECT t.vehicle,
    coalesce((SELECT r.vehicle_group FROM vehicle_rules AS r
              WHERE contains(lower(t.vehicle), lower(r.pattern)) ORDER BY r.rule_order LIMIT 1), 'other') AS vehicle_type,
    (SELECT min(r.rule_order) FROM vehicle_rules AS r WHERE contains(lower(t.vehicle), lower(r.pattern))) AS rule_order,
    t.reports
FROM (SELECT vehicle, count(*) AS reports FROM scoped_incidents WHERE vehicle IS NOT NULL GROUP BY vehicle) AS t
ORDER BY t.reports DESC, t.vehicle
