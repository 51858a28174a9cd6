WITH w AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY collision_id ORDER BY received_at DESC, update_id DESC) AS rn
        FROM crash_updates
    ) AS ranked WHERE rn = 1
), b AS (SELECT DISTINCT * FROM crashes)
SELECT coalesce(w.collision_id, b.collision_id) AS collision_id,
    CASE WHEN w.update_id IS NOT NULL THEN w.crash_date ELSE b.crash_date END AS crash_date,
    CASE WHEN w.update_id IS NOT NULL THEN w.crash_time ELSE b.crash_time END AS crash_time,
    CASE WHEN w.update_id IS NOT NULL THEN w.borough ELSE b.borough END AS borough,
    CASE WHEN w.update_id IS NOT NULL THEN w.zip_code ELSE b.zip_code END AS zip_code,
    CASE WHEN w.update_id IS NOT NULL THEN w.latitude ELSE b.latitude END AS latitude,
    CASE WHEN w.update_id IS NOT NULL THEN w.longitude ELSE b.longitude END AS longitude,
    CASE WHEN w.update_id IS NOT NULL THEN w.on_street_name ELSE b.on_street_name END AS on_street_name,
    CASE WHEN w.update_id IS NOT NULL THEN w.cross_street_name ELSE b.cross_street_name END AS cross_street_name,
    CASE WHEN w.update_id IS NOT NULL THEN w.off_street_name ELSE b.off_street_name END AS off_street_name,
    CASE WHEN w.update_id IS NOT NULL THEN w.number_of_persons_injured ELSE b.number_of_persons_injured END AS number_of_persons_injured,
    CASE WHEN w.update_id IS NOT NULL THEN w.number_of_persons_killed ELSE b.number_of_persons_killed END AS number_of_persons_killed,
    CASE WHEN w.update_id IS NOT NULL THEN w.number_of_pedestrians_injured ELSE b.number_of_pedestrians_injured END AS number_of_pedestrians_injured,
    CASE WHEN w.update_id IS NOT NULL THEN w.number_of_pedestrians_killed ELSE b.number_of_pedestrians_killed END AS number_of_pedestrians_killed,
    CASE WHEN w.update_id IS NOT NULL THEN w.number_of_cyclist_injured ELSE b.number_of_cyclist_injured END AS number_of_cyclist_injured,
    CASE WHEN w.update_id IS NOT NULL THEN w.number_of_cyclist_killed ELSE b.number_of_cyclist_killed END AS number_of_cyclist_killed,
    CASE WHEN w.update_id IS NOT NULL THEN w.number_of_motorist_injured ELSE b.number_of_motorist_injured END AS number_of_motorist_injured,
    CASE WHEN w.update_id IS NOT NULL THEN w.number_of_motorist_killed ELSE b.number_of_motorist_killed END AS number_of_motorist_killed,
    CASE WHEN w.update_id IS NOT NULL THEN w.contributing_factor_vehicle_1 ELSE b.contributing_factor_vehicle_1 END AS contributing_factor_vehicle_1,
    CASE WHEN w.update_id IS NOT NULL THEN w.contributing_factor_vehicle_2 ELSE b.contributing_factor_vehicle_2 END AS contributing_factor_vehicle_2,
    CASE WHEN w.update_id IS NOT NULL THEN w.contributing_factor_vehicle_3 ELSE b.contributing_factor_vehicle_3 END AS contributing_factor_vehicle_3,
    CASE WHEN w.update_id IS NOT NULL THEN w.vehicle_type_code_1 ELSE b.vehicle_type_code_1 END AS vehicle_type_code_1,
    CASE WHEN w.update_id IS NOT NULL THEN w.vehicle_type_code_2 ELSE b.vehicle_type_code_2 END AS vehicle_type_code_2,
    CASE WHEN w.update_id IS NOT NULL THEN w.vehicle_type_code_3 ELSE b.vehicle_type_code_3 END AS vehicle_type_code_3,
    w.update_id AS last_update_id
FROM b FULL OUTER JOIN w ON b.collision_id = w.collision_id
WHERE w.change_kind IS NULL OR w.change_kind <> 'retract'
