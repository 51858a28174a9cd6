-- uses: scoped_incidents, binned_incidents, clean_incidents
SELECT stage_order, stage, rows FROM (
    SELECT 1 AS stage_order, 'raw rows' AS stage, (SELECT count(*) FROM crashes) AS rows
    UNION ALL SELECT 2, 'distinct reports', (SELECT count(DISTINCT collision_id) FROM crashes)
    UNION ALL SELECT 3, 'valid date', (
        SELECT count(DISTINCT collision_id) FROM crashes
        WHERE regexp_full_match(crash_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
          AND try_strptime(crash_date, '%m/%d/%Y') IS NOT NULL)
    UNION ALL SELECT 4, 'scoped', (SELECT count(*) FROM scoped_incidents)
    UNION ALL SELECT 5, 'clean', (SELECT count(*) FROM clean_incidents)
    UNION ALL SELECT 6, 'serious', (SELECT count(*) FROM clean_incidents WHERE severity_level = 'serious crash')
    UNION ALL SELECT 7, 'moderate', (SELECT count(*) FROM clean_incidents WHERE severity_level = 'moderate crash')
    UNION ALL SELECT 8, 'no injury', (SELECT count(*) FROM clean_incidents WHERE severity_level = 'no injury crash')
) AS s
ORDER BY stage_order
