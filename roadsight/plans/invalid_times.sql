SELECT crash_time, count(*) AS reports
FROM (SELECT DISTINCT collision_id, crash_time FROM crashes) AS r
WHERE NOT coalesce(regexp_full_match(crash_time, '([01]?[0-9]|2[0-3]):([0-5]?[0-9])(:[0-5]?[0-9])?'), false)
GROUP BY crash_time
ORDER BY reports DESC, crash_time NULLS LAST
