WITH states AS (
    SELECT DISTINCT collision_id, NULL::BIGINT AS update_id, 'export' AS change_kind, NULL::TIMESTAMP AS valid_from, COLUMNS(* EXCLUDE (collision_id)) FROM crashes
    UNION ALL BY NAME
    SELECT DISTINCT * RENAME (received_at AS valid_from) FROM crash_updates
),
numbered AS (
    SELECT *, CAST(row_number() OVER w AS INTEGER) AS version, lead(valid_from) OVER w AS valid_to,
        [CASE WHEN crash_date IS DISTINCT FROM lag(crash_date) OVER w THEN 'crash_date' END,
        CASE WHEN crash_time IS DISTINCT FROM lag(crash_time) OVER w THEN 'crash_time' END,
        CASE WHEN borough IS DISTINCT FROM lag(borough) OVER w THEN 'borough' END,
        CASE WHEN zip_code IS DISTINCT FROM lag(zip_code) OVER w THEN 'zip_code' END,
        CASE WHEN latitude IS DISTINCT FROM lag(latitude) OVER w THEN 'latitude' END,
        CASE WHEN longitude IS DISTINCT FROM lag(longitude) OVER w THEN 'longitude' END,
        CASE WHEN on_street_name IS DISTINCT FROM lag(on_street_name) OVER w THEN 'on_street_name' END,
        CASE WHEN cross_street_name IS DISTINCT FROM lag(cross_street_name) OVER w THEN 'cross_street_name' END,
        CASE WHEN off_street_name IS DISTINCT FROM lag(off_street_name) OVER w THEN 'off_street_name' END,
        CASE WHEN number_of_persons_injured IS DISTINCT FROM lag(number_of_persons_injured) OVER w THEN 'number_of_persons_injured' END,
        CASE WHEN number_of_persons_killed IS DISTINCT FROM lag(number_of_persons_killed) OVER w THEN 'number_of_persons_killed' END,
        CASE WHEN number_of_pedestrians_injured IS DISTINCT FROM lag(number_of_pedestrians_injured) OVER w THEN 'number_of_pedestrians_injured' END,
        CASE WHEN number_of_pedestrians_killed IS DISTINCT FROM lag(number_of_pedestrians_killed) OVER w THEN 'number_of_pedestrians_killed' END,
        CASE WHEN number_of_cyclist_injured IS DISTINCT FROM lag(number_of_cyclist_injured) OVER w THEN 'number_of_cyclist_injured' END,
        CASE WHEN number_of_cyclist_killed IS DISTINCT FROM lag(number_of_cyclist_killed) OVER w THEN 'number_of_cyclist_killed' END,
        CASE WHEN number_of_motorist_injured IS DISTINCT FROM lag(number_of_motorist_injured) OVER w THEN 'number_of_motorist_injured' END,
        CASE WHEN number_of_motorist_killed IS DISTINCT FROM lag(number_of_motorist_killed) OVER w THEN 'number_of_motorist_killed' END,
        CASE WHEN contributing_factor_vehicle_1 IS DISTINCT FROM lag(contributing_factor_vehicle_1) OVER w THEN 'contributing_factor_vehicle_1' END,
        CASE WHEN contributing_factor_vehicle_2 IS DISTINCT FROM lag(contributing_factor_vehicle_2) OVER w THEN 'contributing_factor_vehicle_2' END,
        CASE WHEN contributing_factor_vehicle_3 IS DISTINCT FROM lag(contributing_factor_vehicle_3) OVER w THEN 'contributing_factor_vehicle_3' END,
        CASE WHEN vehicle_type_code_1 IS DISTINCT FROM lag(vehicle_type_code_1) OVER w THEN 'vehicle_type_code_1' END,
        CASE WHEN vehicle_type_code_2 IS DISTINCT FROM lag(vehicle_type_code_2) OVER w THEN 'vehicle_type_code_2' END,
        CASE WHEN vehicle_type_code_3 IS DISTINCT FROM lag(vehicle_type_code_3) OVER w THEN 'vehicle_type_code_3' END] AS differing
    FROM states WINDOW w AS (PARTITION BY collision_id ORDER BY valid_from NULLS FIRST, update_id)
)
SELECT collision_id, version, update_id, change_kind, valid_from, valid_to,
    valid_to IS NULL AND change_kind <> 'retract' AS is_current,
    CASE WHEN version = 1 THEN [] ELSE list_filter(differing, lambda name: name IS NOT NULL) END AS changed,
    COLUMNS(* EXCLUDE (collision_id, version, update_id, change_kind, valid_from, valid_to, differing))
FROM numbered
