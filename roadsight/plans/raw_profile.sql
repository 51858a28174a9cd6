SELECT 'collision_id' AS column_name, count(*) AS row_count,
    count(*) FILTER (WHERE collision_id IS NULL) AS null_count, count(DISTINCT collision_id) AS distinct_count
FROM crashes
UNION ALL
SELECT 'crash_date' AS column_name, count(*) AS row_count,
    count(*) FILTER (WHERE crash_date IS NULL) AS null_count, count(DISTINCT crash_date) AS distinct_count
FROM crashes
UNION ALL
SELECT 'crash_time' AS column_name, count(*) AS row_count,
    count(*) FILTER (WHERE crash_time IS NULL) AS null_count, count(DISTINCT crash_time) AS distinct_count
FROM crashes
UNION ALL
SELECT 'borough' AS column_name, count(*) AS row_count,
    count(*) FILTER (WHERE borough IS NULL) AS null_count, count(DISTINCT borough) AS distinct_count
FROM crashes
UNION ALL
SELECT 'zip_code' AS column_name, count(*) AS row_count,
    count(*) FILTER (WHERE zip_code IS NULL) AS null_count, count(DISTINCT zip_code) AS distinct_count
FROM crashes
UNION ALL
SELECT 'latitude' AS column_name, count(*) AS row_count,
    count(*) FILTER (WHERE latitude IS NULL) AS null_count, count(DISTINCT latitude) AS distinct_count
FROM crashes
UNION ALL
SELECT 'longitude' AS column_name, count(*) AS row_count,
    count(*) FILTER (WHERE longitude IS NULL) AS null_count, count(DISTINCT longitude) AS distinct_count
FROM crashes
UNION ALL
SELECT 'on_street_name' AS column_name, count(*) AS row_count,
    count(*) FILTER (WHERE on_street_name IS NULL) AS null_count, count(DISTINCT on_street_name) AS distinct_count
FROM crashes
UNION ALL
SELECT 'cross_street_name' AS column_name, count(*) AS row_count,
    count(*) FILTER (WHERE cross_street_name IS NULL) AS null_count, count(DISTINCT cross_street_name) AS distinct_count
FROM crashes
UNION ALL
SELECT 'off_street_name' AS column_name, count(*) AS row_count,
    count(*) FILTER (WHERE off_street_name IS NULL) AS null_count, count(DISTINCT off_street_name) AS distinct_count
FROM crashes
UNION ALL
SELECT 'number_of_persons_injured' AS column_name, count(*) AS row_count,
    count(*) FILTER (WHERE number_of_persons_injured IS NULL) AS null_count, count(DISTINCT number_of_persons_injured) AS distinct_count
FROM crashes
UNION ALL
SELECT 'number_of_persons_killed' AS column_name, count(*) AS row_count,
    count(*) FILTER (WHERE number_of_persons_killed IS NULL) AS null_count, count(DISTINCT number_of_persons_killed) AS distinct_count
FROM crashes
UNION ALL
SELECT 'number_of_pedestrians_injured' AS column_name, count(*) AS row_count,
    count(*) FILTER (WHERE number_of_pedestrians_injured IS NULL) AS null_count, count(DISTINCT number_of_pedestrians_injured) AS distinct_count
FROM crashes
UNION ALL
SELECT 'number_of_pedestrians_killed' AS column_name, count(*) AS row_count,
    count(*) FILTER (WHERE number_of_pedestrians_killed IS NULL) AS null_count, count(DISTINCT number_of_pedestrians_killed) AS distinct_count
FROM crashes
UNION ALL
SELECT 'number_of_cyclist_injured' AS column_name, count(*) AS row_count,
    count(*) FILTER (WHERE number_of_cyclist_injured IS NULL) AS null_count, count(DISTINCT number_of_cyclist_injured) AS distinct_count
FROM crashes
UNION ALL
SELECT 'number_of_cyclist_killed' AS column_name, count(*) AS row_count,
    count(*) FILTER (WHERE number_of_cyclist_killed IS NULL) AS null_count, count(DISTINCT number_of_cyclist_killed) AS distinct_count
FROM crashes
UNION ALL
SELECT 'number_of_motorist_injured' AS column_name, count(*) AS row_count,
    count(*) FILTER (WHERE number_of_motorist_injured IS NULL) AS null_count, count(DISTINCT number_of_motorist_injured) AS distinct_count
FROM crashes
UNION ALL
SELECT 'number_of_motorist_killed' AS column_name, count(*) AS row_count,
    count(*) FILTER (WHERE number_of_motorist_killed IS NULL) AS null_count, count(DISTINCT number_of_motorist_killed) AS distinct_count
FROM crashes
UNION ALL
SELECT 'contributing_factor_vehicle_1' AS column_name, count(*) AS row_count,
    count(*) FILTER (WHERE contributing_factor_vehicle_1 IS NULL) AS null_count, count(DISTINCT contributing_factor_vehicle_1) AS distinct_count
FROM crashes
UNION ALL
SELECT 'contributing_factor_vehicle_2' AS column_name, count(*) AS row_count,
    count(*) FILTER (WHERE contributing_factor_vehicle_2 IS NULL) AS null_count, count(DISTINCT contributing_factor_vehicle_2) AS distinct_count
FROM crashes
UNION ALL
SELECT 'contributing_factor_vehicle_3' AS column_name, count(*) AS row_count,
    count(*) FILTER (WHERE contributing_factor_vehicle_3 IS NULL) AS null_count, count(DISTINCT contributing_factor_vehicle_3) AS distinct_count
FROM crashes
UNION ALL
SELECT 'vehicle_type_code_1' AS column_name, count(*) AS row_count,
    count(*) FILTER (WHERE vehicle_type_code_1 IS NULL) AS null_count, count(DISTINCT vehicle_type_code_1) AS distinct_count
FROM crashes
UNION ALL
SELECT 'vehicle_type_code_2' AS column_name, count(*) AS row_count,
    count(*) FILTER (WHERE vehicle_type_code_2 IS NULL) AS null_count, count(DISTINCT vehicle_type_code_2) AS distinct_count
FROM crashes
UNION ALL
SELECT 'vehicle_type_code_3' AS column_name, count(*) AS row_count,
    count(*) FILTER (WHERE vehicle_type_code_3 IS NULL) AS null_count, count(DISTINCT vehicle_type_code_3) AS distinct_count
FROM crashes
