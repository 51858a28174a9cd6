SELECT vehicle, count_estimate FROM (
    SELECT vehicle_type_code_1 AS vehicle, count(*) AS count_estimate,
        sum(count(*)) OVER () AS n
    FROM (SELECT DISTINCT collision_id, vehicle_type_code_1 FROM crashes) AS r
    GROUP BY vehicle_type_code_1
) AS c
WHERE vehicle IS NOT NULL AND count_estimate >= 0.01 * n
ORDER BY count_estimate DESC, vehicle
