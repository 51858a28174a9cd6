-- uses: scoped_incidents, binned_incidents
SELECT 'crash_date' AS column_name, count(*) FILTER (WHERE crash_date IS NULL) AS null_count FROM binned_incidents
UNION ALL
SELECT 'crash_time' AS column_name, count(*) FILTER (WHERE crash_time IS NULL) AS null_count FROM binned_incidents
UNION ALL
SELECT 'borough' AS column_name, count(*) FILTER (WHERE borough IS NULL) AS null_count FROM binned_incidents
UNION ALL
SELECT 'injured' AS column_name, count(*) FILTER (WHERE injured IS NULL) AS null_count FROM binned_incidents
UNION ALL
SELECT 'killed' AS column_name, count(*) FILTER (WHERE killed IS NULL) AS null_count FROM binned_incidents
UNION ALL
SELECT 'factor' AS column_name, count(*) FILTER (WHERE factor IS NULL) AS null_count FROM binned_incidents
UNION ALL
SELECT 'vehicle' AS column_name, count(*) FILTER (WHERE vehicle IS NULL) AS null_count FROM binned_incidents
UNION ALL
SELECT 'contributing_factor_binned' AS column_name, count(*) FILTER (WHERE contributing_factor_binned IS NULL) AS null_count FROM binned_incidents
UNION ALL
SELECT 'vehicle_type' AS column_name, count(*) FILTER (WHERE vehicle_type IS NULL) AS null_count FROM binned_incidents
UNION ALL
SELECT 'month' AS column_name, count(*) FILTER (WHERE month IS NULL) AS null_count FROM binned_incidents
UNION ALL
SELECT 'crash_hour' AS column_name, count(*) FILTER (WHERE crash_hour IS NULL) AS null_count FROM binned_incidents
UNION ALL
SELECT 'time_of_day' AS column_name, count(*) FILTER (WHERE time_of_day IS NULL) AS null_count FROM binned_incidents
