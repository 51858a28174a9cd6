-- uses: scoped_incidents, binned_incidents, clean_incidents, weighted_incidents
SELECT column_name, level, CAST(row_number() OVER (PARTITION BY column_name ORDER BY count DESC, level) - 1 AS INTEGER) AS code, count
FROM (
    SELECT 'borough' AS column_name, borough AS level, count(*) AS count FROM weighted_incidents GROUP BY 2
    UNION ALL SELECT 'contributing_factor_binned', contributing_factor_binned, count(*) FROM weighted_incidents GROUP BY 2
    UNION ALL SELECT 'vehicle_type', vehicle_type, count(*) FROM weighted_incidents GROUP BY 2
    UNION ALL SELECT 'month', CAST(month AS VARCHAR), count(*) FROM weighted_incidents GROUP BY 2
) AS c
ORDER BY column_name, code
