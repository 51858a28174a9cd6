-- uses: scoped_incidents, binned_incidents
SELECT *,
    crash_hour + CAST(split_part(crash_time, ':', 2) AS INTEGER) / 60.0 AS time_continuous,
    CASE WHEN killed > 0 OR injured > 4 THEN 'serious crash'
         WHEN injured BETWEEN 1 AND 4 THEN 'moderate crash'
         ELSE 'no injury crash' END AS severity_level
FROM binned_incidents
WHERE crash_date IS NOT NULL AND crash_time IS NOT NULL AND borough IS NOT NULL
  AND injured IS NOT NULL AND killed IS NOT NULL AND factor IS NOT NULL AND vehicle IS NOT NULL
  AND contributing_factor_binned IS NOT NULL AND vehicle_type IS NOT NULL AND month IS NOT NULL
  AND crash_hour IS NOT NULL AND time_of_day IS NOT NULL
