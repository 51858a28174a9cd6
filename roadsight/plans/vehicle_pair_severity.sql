-- uses: scoped_incidents, binned_incidents, clean_incidents
WITH vehicles AS (
    SELECT DISTINCT collision_id, 1 AS place, vehicle_type_code_1 AS vehicle_text FROM crashes
    UNION ALL SELECT DISTINCT collision_id, 2, vehicle_type_code_2 FROM crashes
    UNION ALL SELECT DISTINCT collision_id, 3, vehicle_type_code_3 FROM crashes
),
grouped AS (
    SELECT collision_id, place,
        coalesce((SELECT r.vehicle_group FROM vehicle_rules AS r
                  WHERE contains(lower(vehicle_text), lower(r.pattern)) ORDER BY r.rule_order LIMIT 1), 'other') AS grp
    FROM vehicles WHERE vehicle_text IS NOT NULL
),
pairs AS (
    SELECT DISTINCT a.collision_id, least(a.grp, b.grp) AS vehicle_a, greatest(a.grp, b.grp) AS vehicle_b
    FROM grouped AS a JOIN grouped AS b ON a.collision_id = b.collision_id AND a.place < b.place
)
SELECT vehicle_a, vehicle_b, severity_level, count(*) AS collisions
FROM clean_incidents JOIN pairs USING (collision_id)
GROUP BY ALL
