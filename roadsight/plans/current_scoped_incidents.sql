-- uses: current_crashes
SELECT DISTINCT
    collision_id,
    parsed_date AS crash_date,
    crash_time,
    borough,
    number_of_persons_injured AS injured,
    number_of_persons_killed AS killed,
    contributing_factor_vehicle_1 AS factor,
    vehicle_type_code_1 AS vehicle
FROM (
    SELECT *,
        CASE WHEN regexp_full_match(crash_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
             THEN CAST(try_strptime(crash_date, '%m/%d/%Y') AS DATE) END AS parsed_date
    FROM current_crashes
) AS r
WHERE parsed_date >= DATE '2022-01-01' AND parsed_date < DATE '2023-01-01'
