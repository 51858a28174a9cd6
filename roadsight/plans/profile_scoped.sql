-- uses: scoped_incidents
SELECT 'crash_date' AS column_name, count(*) AS row_count,
    count(*) FILTER (WHERE crash_date IS NULL) AS null_count, count(DISTINCT crash_date) AS distinct_count
FROM scoped_incidents
UNION ALL
SELECT 'crash_time' AS column_name, count(*) AS row_count,
    count(*) FILTER (WHERE crash_time IS NULL) AS null_count, count(DISTINCT crash_time) AS distinct_count
FROM scoped_incidents
UNION ALL
SELECT 'borough' AS column_name, count(*) AS row_count,
    count(*) FILTER (WHERE borough IS NULL) AS null_count, count(DISTINCT borough) AS distinct_count
FROM scoped_incidents
UNION ALL
SELECT 'injured' AS column_name, count(*) AS row_count,
    count(*) FILTER (WHERE injured IS NULL) AS null_count, count(DISTINCT injured) AS distinct_count
FROM scoped_incidents
UNION ALL
SELECT 'killed' AS column_name, count(*) AS row_count,
    count(*) FILTER (WHERE killed IS NULL) AS null_count, count(DISTINCT killed) AS distinct_count
FROM scoped_incidents
UNION ALL
SELECT 'factor' AS column_name, count(*) AS row_count,
    count(*) FILTER (WHERE factor IS NULL) AS null_count, count(DISTINCT factor) AS distinct_count
FROM scoped_incidents
UNION ALL
SELECT 'vehicle' AS column_name, count(*) AS row_count,
    count(*) FILTER (WHERE vehicle IS NULL) AS null_count, count(DISTINCT vehicle) AS distinct_count
FROM scoped_incidents
