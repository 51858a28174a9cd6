SELECT vehicle_type_code_1 AS vehicle, count(*) AS reports
FROM (SELECT DISTINCT collision_id, vehicle_type_code_1 FROM crashes) AS r
WHERE vehicle_type_code_1 IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM vehicle_rules AS v
                  WHERE contains(lower(r.vehicle_type_code_1), lower(v.pattern)))
GROUP BY vehicle_type_code_1
ORDER BY reports DESC, vehicle
