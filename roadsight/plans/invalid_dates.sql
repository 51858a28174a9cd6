SELECT crash_date, count(*) AS reports
FROM (SELECT DISTINCT collision_id, crash_date FROM crashes) AS r
WHERE NOT coalesce(regexp_full_match(crash_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                   AND try_strptime(crash_date, '%m/%d/%Y') IS NOT NULL, false)
GROUP BY crash_date
ORDER BY reports DESC, crash_date NULLS LAST
