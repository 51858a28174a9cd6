WITH d AS (
    SELECT DISTINCT collision_id,
        CASE WHEN regexp_full_match(crash_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
             THEN CAST(try_strptime(crash_date, '%m/%d/%Y') AS DATE) END AS crash_date,
        crash_time, coalesce(borough, 'other') AS borough,
        number_of_persons_injured AS injured, number_of_persons_killed AS killed,
        contributing_factor_vehicle_1 AS factor, vehicle_type_code_1 AS vehicle
    FROM crashes
), b AS (
    SELECT d.*, g.factor_group AS contributing_factor_binned,
        coalesce((SELECT r.vehicle_group FROM vehicle_rules AS r
                  WHERE contains(lower(d.vehicle), lower(r.pattern)) ORDER BY r.rule_order LIMIT 1), 'other') AS vehicle_type,
        CASE WHEN regexp_full_match(d.crash_time, '([01]?[0-9]|2[0-3]):([0-5]?[0-9])(:[0-5]?[0-9])?')
             THEN CAST(split_part(d.crash_time, ':', 1) AS INTEGER) END AS crash_hour
    FROM d LEFT JOIN factor_groups AS g ON g.factor = d.factor
    WHERE d.crash_date IS NOT NULL
)
SELECT collision_id, CAST(year(crash_date) AS INTEGER) AS year, crash_date, crash_time, borough,
    injured, killed, factor, vehicle, contributing_factor_binned, vehicle_type, CAST(month(crash_date) AS INTEGER) AS month, crash_hour,
    CASE WHEN crash_hour BETWEEN 6 AND 11 THEN 'morning' WHEN crash_hour BETWEEN 12 AND 17 THEN 'afternoon'
         WHEN crash_hour BETWEEN 18 AND 23 THEN 'evening' ELSE 'midnight' END AS time_of_day,
    crash_hour + CAST(split_part(crash_time, ':', 2) AS INTEGER) / 60.0 AS time_continuous,
    CASE WHEN killed > 0 OR injured > 4 THEN 'serious crash'
         WHEN injured BETWEEN 1 AND 4 THEN 'moderate crash' ELSE 'no injury crash' END AS severity_level
FROM b
WHERE crash_time IS NOT NULL AND injured IS NOT NULL AND killed IS NOT NULL AND factor IS NOT NULL
  AND vehicle IS NOT NULL AND contributing_factor_binned IS NOT NULL AND crash_hour IS NOT NULL
