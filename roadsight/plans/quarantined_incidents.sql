-- uses: scoped_incidents, binned_incidents
SELECT collision_id,
    CASE WHEN crash_time IS NULL THEN 'crash_time'
         WHEN injured IS NULL THEN 'injured'
         WHEN killed IS NULL THEN 'killed'
         WHEN factor IS NULL THEN 'factor'
         WHEN vehicle IS NULL THEN 'vehicle'
         WHEN contributing_factor_binned IS NULL THEN 'contributing_factor_binned'
         WHEN crash_hour IS NULL THEN 'crash_hour' END AS reason,
    crash_time, factor, vehicle
FROM binned_incidents
WHERE crash_time IS NULL OR injured IS NULL OR killed IS NULL OR factor IS NULL OR vehicle IS NULL
   OR contributing_factor_binned IS NULL OR crash_hour IS NULL
